import duckdb
import pytest
from pyspark.sql import functions as F

from coursepulse.definitions import load_sql_definitions
from coursepulse.llm import queries
from coursepulse.llm.line_dedup import (
    BoilerplateConfig,
    find_boilerplate_lines,
    remove_boilerplate,
)
from tests.building import make_df
from tests.comparing import (
    assert_results_equal,
    get_explain_output,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    generate_text,
    write_corpus,
)

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        document(n, f"Menu\n\n{generate_text(n)}\n Menu\r\n", f"site{n}")
        for n in range(15)
    ),
    *(
        document(20 + n, f"on ten sites\n{generate_text(n + 20)}", f"site{n}")
        for n in range(10)
    ),
    *(document(30 + n, "on nine sites", f"site{n % 9}") for n in range(30)),
    *[document(None, "on nine sites\nMenu", None)] * 3,
    document(70, "Menu"),
    document(71, "Menu\nown line\n" * 30_000),
]


def assert_matches_reference(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        sql = load_sql_definitions("coursepulse.llm")["strip_boilerplate"]
        expected = connection.sql(sql).to_arrow_table()
    actual_df = queries.strip_boilerplate(spark, data_dir)
    assert_results_equal(actual_df, expected)
    assert any(
        expected["n_removed"].to_pylist()
    ) and "Python" not in get_explain_output(actual_df)


def test_sample_data_matches_sql_reference(spark, sample_dir):
    assert_matches_reference(spark, sample_dir)


def test_edge_cases_match_sql_reference_without_broadcast(spark, tmp_path, as_if_huge):
    assert_matches_reference(spark, write_corpus(tmp_path, ROWS))


def test_exact_counts_correct_hll_estimation_errors(spark):
    rows = [
        (line, f"{line}/{site}") for line in range(100, 500, 4) for site in range(line)
    ]
    occurrences_df = make_df(spark, rows, "line long, site string")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", 6))
    estimates = collect_sorted_rows(occurrences_df.groupBy("line").agg(estimate))
    assert any((line >= 200) != (num_sites >= 200) for line, num_sites in estimates)

    actual_df = find_boilerplate_lines(
        occurrences_df, BoilerplateConfig(min_sites=200, sketch_bits=6)
    )
    assert collect_sorted_rows(actual_df) == [(line,) for line in range(200, 500, 4)]


@pytest.mark.parametrize(
    ("spare_first", "expected"),
    [
        (False, {4: "own", 5: None, 6: ""}),
        (True, {1: "story\nfooter", 2: "story\nfooter", 4: "own", 5: None, 6: ""}),
    ],
)
def test_drops_boilerplate_only_documents_and_preserves_columns(
    spark, spare_first, expected
):
    texts = {None: "story\n ", 1: "story\nfooter", 2: "story\nfooter", 4: "own\nfooter"}
    rows = [document(n, text, str(n)) for n, text in (texts | {5: None, 6: ""}).items()]
    config = BoilerplateConfig(min_sites=3, spare_first=spare_first)
    cleaned_df = remove_boilerplate(make_documents_df(spark, rows), config)
    actual = cleaned_df.toArrow().sort_by("doc_id").to_pylist()
    assert actual == [document(n, text, str(n)) for n, text in expected.items()]
