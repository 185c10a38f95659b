"""Tests for resolving, joining and fuzzy matching company lists. All names and keys are synthetic."""

import random
import string
from datetime import timedelta

import pytest

from filingtone.functions.keys import NO_MATCH_SENTENCE
from filingtone.jobs.companies import (
    CompanyList,
    apply_lookup_results,
    link_lists,
    merge_keyed_lists,
    resolve_list,
)
from filingtone.operators.companies import resolve_ids
from filingtone.operators.fuzzy_names import (
    candidate_pairs,
    fuzzy_match_names,
    suggest_entries,
)
from filingtone.plans.companies_sql import RESOLVED_FINANCIALS_SQL
from filingtone.sources.tables import Tables
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    operator_input_columns,
    csv_rows,
    recorded_plans,
)
from tests.samples import NOON


@pytest.fixture
def directory(table):
    entries = [
        ("ACME TOOLS", "0000000001"),
        (" acme ", "0000000100"),
        ("ACME", "0000000020"),
        ("BOLT CO", "3"),
    ]
    return table("company_directory", *entries)


def test_resolved_keys_match_sql(spark, data_dir):
    tables = Tables(spark, data_dir)
    resolved_df = resolve_ids(
        tables["wide_financials"], "ragione_sociale", tables["company_directory"]
    )
    assert_matches_sql(resolved_df, RESOLVED_FINANCIALS_SQL, data_dir)


def test_resolve_list_writes_all_columns_and_does_not_overwrite_input(
    directory, tmp_path
):
    input_path = tmp_path / "list.csv"
    content = (
        'Ragione sociale,"Note, rev. 2",CIK_extracted\n"Acme, Inc.",007,9\nNobody,x,9\n'
    )
    input_path.write_text(content)
    companies = CompanyList(str(input_path), "ragione_sociale")
    resolve_list(companies, directory, str(tmp_path / "out"), cik="cik_extracted")
    assert csv_rows(tmp_path / "out") == [
        {
            "Ragione sociale": "Acme, Inc.",
            "Note, rev. 2": "007",
            "CIK_extracted": "20",
            "search_name": "ACME",
        },
        {
            "Ragione sociale": "Nobody",
            "Note, rev. 2": "x",
            "CIK_extracted": "",
            "search_name": "NOBODY",
        },
    ]
    for output_path in (input_path, tmp_path):
        with pytest.raises(ValueError, match="would replace the input"):
            resolve_list(companies, directory, str(output_path))
    assert input_path.read_text() == content


@pytest.fixture
def lists(tmp_path):
    unresolved_rows = f"Nobody,,x\nNobody,{NO_MATCH_SENTENCE},x\n"
    (tmp_path / "cases.csv").write_text(
        f"NameCorp,CIK_extracted,note\nAcme,1,a\nAcme,1.0,b\nBolt,2,c\n{unresolved_rows}"
    )
    (tmp_path / "firms.csv").write_text(
        f"Ragione sociale,CIK_extracted,Note\nBolt,001,d\nNobody,1,e\n{unresolved_rows}"
    )
    return CompanyList(f"{tmp_path}/cases.csv", "name_corp"), CompanyList(
        f"{tmp_path}/firms.csv", "ragione_sociale"
    )


def test_merge_normalizes_join_keys_and_excludes_missing_keys(spark, lists, tmp_path):
    merged_df = merge_keyed_lists(spark, *lists, str(tmp_path / "out"))
    assert_rows_equal(
        merged_df.select("cik_extracted", "note_x", "Note_y"),
        [("1", x, y) for x in "ab" for y in "de"],
    )


def test_link_lists_resolves_by_name_and_also_writes_unresolved_rows(
    lists, directory, tmp_path
):
    linked_df = link_lists(*lists, directory, str(tmp_path / "out"))
    assert_rows_equal(
        linked_df.select("cik", "CIK_extracted_x", "CIK_extracted_y"),
        [("3", "2", "001")],
    )
    assert [
        len(csv_rows(tmp_path / "out" / name))
        for name in ("cases", "financials", "linked")
    ] == [5, 4, 1]


def _edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(costs[-1] + 1, previous[j] + 1, previous[j - 1] + (x != y))
            )
    return costs[-1]


def test_fuzzy_match_finds_all_pairs_at_any_name_length(table):
    rng = random.Random(5)

    def add_typos(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "A", "É"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name

    directory_names = {
        "".join(rng.choices("ABCÉ", k=length)) for length in [*range(1, 26)] * 3 + [90]
    }
    query_names = {add_typos(name) for name in sorted(directory_names) * 4} - {""}
    pairs = [
        (a, b, _edit_distance(a, b))
        for a in query_names
        for b in directory_names
        if abs(len(a) - len(b)) <= 2
    ]
    matches_df = fuzzy_match_names(
        table("name string", *zip(query_names)),
        table("name string", (None,), *zip(directory_names)),
    )
    assert_rows_equal(matches_df, [pair for pair in pairs if pair[2] <= 2])


def test_candidate_pairs_scale_linearly_for_names_with_common_suffix(table):
    rng = random.Random(6)
    stems = ["".join(rng.choices(string.ascii_uppercase, k=8)) for _ in range(1000)]
    suffix = "AUTORECEIVABLESOWNERTRUST"
    name_pairs = [(f"{stem[:2]}0{stem[3:]}1{suffix}", stem + suffix) for stem in stems]

    def build_join_inputs(size):
        return [
            table("name string", *zip(names))
            for names in zip(*name_pairs[:size], strict=True)
        ]

    half_count, full_count = (
        candidate_pairs(*build_join_inputs(size)).count() for size in (500, 1000)
    )
    assert full_count < min(2.2 * half_count, 30 * len(name_pairs))
    assert_rows_equal(
        fuzzy_match_names(*build_join_inputs(1000)), [(*pair, 2) for pair in name_pairs]
    )


def test_fuzzy_match_finds_all_pairs_among_many_similar_names(table):
    rng = random.Random(7)
    query_names, directory_names = (
        {
            f"TRUST{''.join(rng.choices('0123', k=rng.randint(5, 7)))}OWNERSERIES"
            for _ in range(n)
        }
        for n in (40, 900)
    )
    pairs = [
        (a, b, _edit_distance(a[5:-11], b[5:-11]))
        for a in query_names
        for b in directory_names
    ]
    matches_df = fuzzy_match_names(
        table("name string", *zip(query_names)),
        table("name string", *zip(directory_names)),
    )
    assert_rows_equal(matches_df, [pair for pair in pairs if pair[2] <= 2])


def test_no_names_or_signatures_are_broadcast(spark, table):
    companies_df = table(
        "row_id long, name string", (1, "Acme Motros"), (2, "Unrelated")
    )
    with recorded_plans(spark) as plans:
        suggestions_df = suggest_entries(
            companies_df, "name", table("company_directory", ("ACME MOTORS", "05"))
        )
        assert_rows_equal(suggestions_df, [(1, "5", 2)])
    assert plans and not operator_input_columns("BroadcastExchange", plans)


def test_lookup_result_is_kept_after_failed_request_but_cleared_by_later_no_match(
    lists, table, tmp_path
):
    later = NOON + timedelta(hours=1)
    pages_df = table(
        "lookup_pages",
        (1, "ACME, Inc.", NOON, "<a>0005</a>"),
        (2, "acme", NOON, "<a>0006</a>"),
        (3, "Acme", later, None),
        (5, "Bolt", NOON, "<a>7</a>"),
        (4, "Bolt", later, f"<a>{NO_MATCH_SENTENCE}</a>"),
    )
    resolved_lists = apply_lookup_results(
        dict(zip(("cases", "firms"), lists, strict=True)), pages_df, f"{tmp_path}/out"
    )
    expected = [("ACME", 2, "found", "6"), ("NOBODY", None, "not_asked", None)] * 2 + [
        ("BOLT", 4, "no_match", None)
    ]
    assert_rows_equal(resolved_lists["cases"].select("_answer.*"), expected)
    assert csv_rows(tmp_path / "out" / "cases")[0] == {
        "NameCorp": "Acme",
        "CIK_extracted": "6",
        "note": "a",
    }
    assert [row["CIK_extracted"] for row in csv_rows(tmp_path / "out" / "firms")] == [
        ""
    ] * 4
