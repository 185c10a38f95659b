"""Builders for small filings and index files. All companies, keys and texts in the tests are synthetic."""

import json
from datetime import date, datetime

NOON = datetime(2020, 6, 1, 12)

TEXT_COLUMNS = {"raw_text", "slice", "section_text", "tokens"}

ID_HEADERS = 'CIK_extracted,Ragione sociale,"Codice NACE Rev. 2, core code (4 cifre)",Codice di consolidamento,Ultimo anno disp.'

REPORT = """<p>Item 1</p><p>Item 1A</p><p>Item 7</p>
<b>ITEM&#160;1.</b><p>We make strong products.</p>
<b>Item&nbsp;1A.</b><p>Litigation may cause a loss, loss.</p>
<b>Item 2.</b><p>Properties</p>
<b>Item 7.</b><p>Revenue could improve.</p>"""


def document(html: str, doc_type: str = "10-K") -> str:
    return f"<DOCUMENT>\n<TYPE>{doc_type}\n{html}\n</DOCUMENT>\n"


def accession(seq: int) -> str:
    return f"0000000000-20-{seq:06d}"


def index_json(*entries: tuple[int, str | None, str | None]) -> str:
    """Build the JSON for an index file from (sequence number, filing date, form) tuples."""
    recent = {
        "accessionNumber": [accession(seq) for seq, _, _ in entries],
        "filingDate": [filing_date for _, filing_date, _ in entries],
        "form": [form for _, _, form in entries],
    }
    return json.dumps({"filings": {"recent": recent}})


def submission_file_row(
    fetch_id: int, cik: int, *entries: tuple, at: datetime = NOON
) -> tuple:
    """Build a ``submission_files`` row."""
    return fetch_id, f"CIK{cik:010d}.json", at, index_json(*entries)


def raw_filing_row(
    download_id: int, cik: int, seq: int, text: str | None, at: datetime = NOON
) -> tuple:
    """Build a ``raw_filings`` row."""
    return download_id, str(cik), accession(seq), at, text


def panel_row(
    row_id: int, cik: str, year: int | None, revenue: float | None = None
) -> tuple:
    """Build a ``company_panel`` row for a company whose last available year is 2020."""
    return row_id, cik, "ACME", "0111", "C1", 2020, year, revenue, *[None] * 7


def delivery(
    section_id: int,
    seq: int,
    text: str | None,
    filing_date: date = date(2020, 3, 9),
    cik: int = 1,
) -> tuple:
    """Build a ``section_texts`` row for Item 7 (Management's Discussion and Analysis)."""
    return section_id, str(cik), accession(seq), filing_date, "item7", NOON, text
