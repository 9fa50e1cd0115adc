"""Language identification tests. The languages generated here are synthetic."""

import zlib

import numpy as np
import pytest

from coursepulse.llm import queries
from coursepulse.llm.bloom import build_sliced_filter, popcounts
from tests import brute_force
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, generate_text, write_corpus


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions = queries.identify_languages(spark, sample_dir).toPandas()
    held_out = predictions[predictions.held_out].merge(
        brute_force.table(sample_dir, "documents")
    )
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() >= 0.98
    assert predictions.score.between(0, 1).all()


def test_handles_many_languages_edge_cases_and_wrong_held_out_labels(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    def make_row(n):
        syllables = tuple(
            chr(0x430 + n % 11 + offset) + vowel for offset in (0, 1) for vowel in "aeo"
        )
        return document(
            n,
            generate_text(n, 40, syllables),
            lang="no" if is_held_out(n) else f"l{n % 11}",
        )

    rows = [*map(make_row, range(110)), *EDGE_CASE_DOCUMENTS, document(-20, "ω")]
    actual = collect_sorted_rows(
        queries.identify_languages(spark, write_corpus(tmp_path, rows))
    )
    by_id = {doc_id: rest for doc_id, *rest in actual}
    assert len(actual) == len(rows)
    assert all(by_id[n][:2] == [is_held_out(n), f"l{n % 11}"] for n in range(110))
    assert all(by_id[doc_id][1:] == ["und", 0.0] for doc_id in (-1, -2, -3, -4))
    assert (
        by_id[-6][1] == "xx"
        and by_id[-20][1] not in ("und", "no")
        and not by_id[None][0]
    )


def test_sliced_filter_contains_members_and_estimates_false_positive_rates(spark):
    hashes = np.random.default_rng(6).integers(2**64, size=200_000, dtype=np.uint64)
    large_set = hashes[:100_000]
    small_set = hashes[:10]
    non_members = hashes[100_000:]
    members = [
        (hash_, slice_id)
        for slice_id, subset in ((0, large_set), (9, small_set))
        for hash_ in subset.view(np.int64)
    ]
    filters = build_sliced_filter(
        make_df(spark, members, "hash long, slice int"), 10, largest_slice=1
    )

    assert popcounts(filters.masks(large_set))[[0, 1, 9]].tolist() == [100_000, 0, 10]
    observed_rates = popcounts(filters.masks(non_members)) / len(non_members)
    assert observed_rates[0] > 0.05
    assert observed_rates == pytest.approx(filters.false_positive_rates(), abs=0.005)
