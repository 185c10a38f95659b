"""Helpers for normalizing company keys (CIKs) and building paths and labels from keys."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    lpad,
    make_date,
    pmod,
    regexp_extract,
    replace,
    substring_index,
)

from filingtone.functions.cells import blank_to_null

# Returned by the registry's name lookup instead of a CIK when there is no match.
NO_MATCH_SENTENCE = "Perform another Company-CIK Lookup."

_CIK = r"^ *0*([1-9]\d{0,9})(?:\.\d+)? *\z"


def canonical_cik(spelling: Column | str) -> Column:
    """Normalize a CIK so that ``320193``, ``320193.0`` and ``0000320193`` compare equal.

    Returns null for anything other than a CIK of one to ten digits, including ``NO_MATCH_SENTENCE``.
    """
    return blank_to_null(regexp_extract(spelling, _CIK, 1))


def padded_cik(cik: Column | str) -> Column:
    """Zero-pad a canonical CIK to the registry's ten-digit format."""
    return lpad(cik, 10, "0")


def index_file_name(cik: Column | str) -> Column:
    """Return the file name of a company's filing index."""
    return concat(lit("CIK"), padded_cik(cik), lit(".json"))


def submission_file_path(cik: Column | str, accession_number: Column | str) -> Column:
    """Return the path of a full submission, relative to the filing archive root."""
    return format_string(
        "%s/%s/%s.txt", cik, replace(accession_number, lit("-")), accession_number
    )


def accession_year(accession_number: Column | str) -> Column:
    """Extract an accession number's issue year, usually the filing year. Electronic filing began in 1993."""
    two_digit_year = regexp_extract(accession_number, r"-(\d\d)-", 1).try_cast("int")
    return 1993 + pmod(two_digit_year - 93, lit(100))


def year_start(year: Column | str) -> Column:
    """Return January 1 of the given year."""
    return make_date(year, lit(1), lit(1))


def year_end(year: Column | str) -> Column:
    """Return December 31 of the given year."""
    return make_date(year, lit(12), lit(31))


def batch_label(input_name: str, started_at: datetime, batch_number: Column) -> Column:
    """Build a result label from ``input_name[:-4]``, the start day, hour and minute, and the batch number."""
    prefix = (
        f"{input_name[:-4]}_{started_at.day}_{started_at.hour}_{started_at.minute}_"
    )
    return concat(lit(prefix), batch_number.cast("string"))


def parse_batch_number(label: Column | str) -> Column:
    """Extract the trailing batch number from a result label."""
    return substring_index(label, "_", -1).try_cast("long")
