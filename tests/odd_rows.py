"""Edge-case rows for the input tables. All are synthetic, and many are deliberately malformed."""

from datetime import date, timedelta
from itertools import count, zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.samples import (
    NOON,
    REPORT,
    accession,
    document,
    raw_filing_row,
    submission_file_row,
    index_json,
)

INF, NAN = float("inf"), float("nan")
LATER = NOON + timedelta(days=900, microseconds=500)

NAMES = [
    "ODD CO",
    "odd, inc.",
    "ODD%",
    "ODD_CO",
    " Ödd (old) /DE/ ",
    'ODD "A"\r\nLINE, INC',
    "ODD\\",
    "ODD (never closed",
    "ODDD C0",
    "O",
    "(ODD)",
    "",
    " , ",
    None,
]
KEYS = [
    "11",
    " 0000000011.50 ",
    "12.0",
    "0",
    "12345678901",
    "9999999999",
    "-11",
    "1e1",
    "١١",
    "11.",
    "11\n",
    "",
    None,
]

TEXTS = [
    "We cannot, CANNOT;\u00a0gonna gonna wanna-be gimme\u2003lemme gotta",
    "not a very\u2003good gain. Never the best? No gain!\nNone.",
    "going the concern going-concern GOING\tconcern chapter 11 chapter 110 material weaknesses",
    "cafe\u0301 café_x ² ½ 株式 𝐀𝐁 📉 soft\u00adhyphen zero\u200bwidth\u2028line",
    "loss " * 512,
    "loss " * 513,
    "The and of...",
    "?! --",
    "",
    None,
]

BODIES = [
    "CONFORMED PERIOD OF REPORT:\t20191231\r\n \tFILED AS OF DATE: 20200230\r\n"
    + document(REPORT, "10-K \r"),
    "CONFORMED SUBMISSION TYPE:\nCONFORMED SUBMISSION TYPE: X\n"
    + document("Item 1 old")
    + document("Item\n7 new"),
    document(
        'Item 1B Item 10 Items 1 xitem 1 éitem 7 𝐀item 7 item 7é _item 1 <a name="item7">item\u20039a item1item7'
    ),
    document(
        "Item 1 &amp;lt; &lt;b&gt; &#146;&#x1F4C9; &#0; &#xD800; &#1114112; &zzq; R&D &#16 a < b <!-- Item 7 -->"
    ),
    document(
        "Item 7Item 7 Item 7A<SCRIPT>x<y</SCRIPT ><style>p{}</style><b>R</b>isk <script>open Item 9A"
    ),
    document("no headings at all"),
    "</DOCUMENT><DOCUMENT><DOCUMENT>\n<TYPE>10-K\nItem 1 nested</DOCUMENT><DOCUMENT></DOCUMENT><DOCUMENT><TYPE>10-K",
    document("Item 1", "10-k")
    + document("Item 1", " ")
    + "<DOCUMENT><TYPE>EX\n<TYPE>10-K\n</DOCUMENT>",
    "<DOCUMENT>\n<TYPE>10-K\ncut off",
    "",
    None,
]

_RESULT_HEADER = "date,item7_negative,cik_code,item7_word_count,item1_word_count,year"
_VALID_INDEX_JSON = index_json((99, "2020-01-01", "10-K"))
_RAGGED_INDEX_JSON = (
    '{"filings":{"recent":{"form":["",""],"accessionNumber":[null,"","b"]}}}'
)
_id_counter = count(10**9)

EDGE_CASE_ROWS = {
    "bankruptcy_cases": [
        *(
            (next(_id_counter), name, key, date(2020, 3, 3), None)
            for name, key in zip_longest(NAMES, KEYS)
        ),
        (next(_id_counter), "ODD CO", "11", date(2022, 3, 1), 7),
        (next(_id_counter), "ODD CO", "13", None, 11),
    ],
    "wide_financials": [
        (
            next(_id_counter),
            key,
            name,
            "0111",
            "C1",
            2021,
            "",
            " 12 ",
            "-1.5",
            "1e3",
            "n.d.",
            "",
        )
        for name, key in zip_longest(NAMES, KEYS)
    ],
    "company_panel": [
        *(
            (next(_id_counter), key, name, "", None, 2021, 2020, 1e-7, 0.1 + 0.2)
            for name, key in zip_longest(NAMES, KEYS)
        ),
        (
            next(_id_counter),
            "11",
            "ODD CO",
            "0",
            "C1",
            None,
            2019,
            INF,
            -0.0,
            NAN,
            10.0,
            -5.0,
            1.0,
            0.0,
            1e22,
        ),
        (
            next(_id_counter),
            "12",
            "ODD CO",
            "0",
            "C1",
            2020,
            2019,
            -1.0,
            None,
            1.0,
            INF,
            1.0,
            1.0,
            -1.0,
            -INF,
        ),
        (next(_id_counter), "15", "BELOW", "0", "C1", 2020, 2019, 1.0, 1.0, 1.0, 8.0),
        (next(_id_counter), "9", "ABOVE", "0", "C1", 2020, 2019, 1.0, 1.0, 1.0, 12.0),
        (next(_id_counter), "14", "NO YEAR"),
        (next(_id_counter),),
    ],
    "already_analyzed": [(key,) for key in KEYS[2:]],
    "company_directory": [
        ("ODD CO", "0000000100"),
        (" odd co ", "0000000011"),
        ("ODD CO", "0000000000"),
        ("ODD COMPANY", "0000000002"),
        ("ÖDD", "0000000012"),
        ("ODD", "n.d."),
        (" ", "0000000013"),
        ("", "0000000014"),
    ],
    "lookup_pages": [
        (next(_id_counter), "ODD", NOON, html)
        for html in (
            "<abbr>1</abbr><A\nHREF='x'>\u00a0<b>00</b>11\n</A ><a>12</a>",
            "<a></a><a>12</a>",
            "<a>0000000000</a>",
            "<article>11</a><a>12",
            "",
        )
    ],
    "submission_files": [
        submission_file_row(
            next(_id_counter),
            11,
            *((n, f"2020-03-{n + 1:02d}", "10-K") for n in range(len(BODIES) + 1)),
        ),
        submission_file_row(
            next(_id_counter),
            12,
            (0, "2019-12-31", "10-k"),
            (20, "2019-12-31", "10-K/A"),
            at=LATER,
        ),
        submission_file_row(
            next(_id_counter),
            12,
            (0, "2018-01-01", "10-Q"),
            (21, "2010-01-01", "10-k/a"),
        ),
        submission_file_row(
            next(_id_counter), 12, (22, "2019-12-31", "NT 10-K"), (23, None, "NT 10-K")
        ),
        submission_file_row(
            next(_id_counter),
            13,
            (1, "2020-02-30", "10-K"),
            (2, "2020-2-3", "10-K"),
            (3, "2020-01-01", " 10-K"),
        ),
        submission_file_row(
            next(_id_counter),
            13,
            (4, "2020-01-01", "8-K"),
            (4, "2020-01-02", "10-K"),
            (5, "2020-01-02", "10-K"),
        ),
        submission_file_row(next(_id_counter), 14),
        *(
            (next(_id_counter), "CIK0000000015.json", NOON, text)
            for text in (
                _VALID_INDEX_JSON[:-1],
                _VALID_INDEX_JSON + "x",
                _VALID_INDEX_JSON.replace('"', "'"),
                f"[{_VALID_INDEX_JSON}]",
                "null",
                "",
            )
        ),
        (next(_id_counter), "cik0000000015.json", NOON, _VALID_INDEX_JSON),
        (next(_id_counter), "CIK0000000016.json", NOON, _RAGGED_INDEX_JSON),
    ],
    "raw_filings": [
        *(
            raw_filing_row(next(_id_counter), 11, seq, document("Item 1 first try"))
            for seq in range(len(BODIES) - 1)
        ),
        *(
            raw_filing_row(next(_id_counter), 11, seq, body)
            for seq, body in enumerate(BODIES)
        ),
        raw_filing_row(next(_id_counter), 11, 0, None, at=LATER),
        raw_filing_row(next(_id_counter), 12, 0, document(REPORT)),
        raw_filing_row(
            next(_id_counter), 13, 5, document(REPORT) + document("", "EX-21")
        ),
    ],
    "section_texts": [
        (
            next(_id_counter),
            "11",
            accession(9),
            date(2019, 1, 1),
            "item1",
            LATER,
            "replaced by a null text",
        ),
        *(
            (
                next(_id_counter),
                "11",
                accession(n),
                date(2020, 3, 1 + n // 2),
                "item1",
                NOON,
                t,
            )
            for n, t in enumerate(TEXTS)
        ),
        (
            next(_id_counter),
            "11",
            accession(0),
            date(2020, 4, 1),
            "item7",
            NOON,
            "same filing, other date",
        ),
        (
            next(_id_counter),
            "12",
            accession(0),
            date(2018, 3, 4),
            "item2",
            NOON,
            "an unusual section name",
        ),
    ],
    "result_files": [
        (
            "odd 1%+.v1.csv",
            NOON,
            f"\n{_RESULT_HEADER}\r\n2020-03-01,0.5,11.0,10.0,3,2020.0\r\n\r\n2020-03-01,0.25,11,10,0\n",
        ),
        (
            "odd_2.csv",
            NOON,
            f"{_RESULT_HEADER}\n2020-03-01,,011,12,,x\n2018-03-04,1e-2,12,7,2.5\n2020-02-30,1,11,1",
        ),
        (
            "odd_3.csv",
            LATER,
            f"{_RESULT_HEADER}\n2018-03-03,1d,12,5\n2018-03-03,1d,12,5\n2017-01-01,0.1,12,0\n,,,,,\n2019\n",
        ),
        ("odd_4.CSV", LATER, f"{_RESULT_HEADER}\n2020-03-01,0.9,11,10\n"),
        ("odd_5.csv", LATER, "item7_word_count\n5\n"),
        ("odd_6.csv", LATER, _RESULT_HEADER),
        ("odd_7.csv", LATER, ""),
    ],
    "tone_lexicon": [
        ("Gain", 2009, 0, 0, 0, 0, 0, 0),
        ("CAFÉ_X", 2020, 2021, -2020, -2021, None, 0, 0),
        ("café_x", 0, -2022, 0, 0, 0, 0, 0),
        (" gon", 2009, 0, 0, 0, 0, 0, 0),
        ("", 2009),
    ],
    "tone_weights": [("finbert", "café_x", 1.0, 1.0, 1.0)],
}


def write_with_edge_cases(source_dir: str, target_dir: Path) -> None:
    """Copy each table with its edge-case rows appended, padding missing trailing columns with nulls."""
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        extra = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=False)) for row in rows],
            table.schema,
        )
        pq.write_table(pa.concat_tables([table, extra]), target_dir / f"{name}.parquet")
