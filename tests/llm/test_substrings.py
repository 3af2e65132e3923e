"""Tests for repeated passage removal against a brute-force reference implementation."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from matchmill.llm.substrings import _WindowPartitioner, remove_repeated_passages
from matchmill.llm.text import Words, ngram_hashes
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, replace_words, generate_text, tokenize
from tests.stopping import losing_executors


def _brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    def get_windows(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]

    min_doc_ids, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(get_windows(tokenize(text)), doc_id)
    for doc_id, text in rows:
        words = tokenize(text)
        duplicate_starts = [
            start
            for start, window in enumerate(get_windows(words))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, cleaned_text, len(words), len(removed_positions)))
    return results


PASSAGE = generate_text(1, 60)
EDGE_CASE_ROWS = [
    (-5, f"{generate_text(2, 20)} {PASSAGE}"),
    (1, PASSAGE.replace(" ", " \t\n")),
    (1, PASSAGE.replace(" ", " \t\n")),
    (2, PASSAGE.upper()),
    (3, " ".join(PASSAGE.split()[:12])),
    (4, " ".join(PASSAGE.split()[:13])),
    (5, generate_text(3, 30)),
    (5, f"{generate_text(3, 30)} {PASSAGE}"),
    (6, "again " * 40),
    (7, "again " * 14 + "and\xa0again"),
    (None, f"{PASSAGE} {generate_text(4, 20)}"),
    (8, generate_text(4, 20)),
    (9, None),
    (10, ""),
    (11, " \n "),
    (2**62, f"{generate_text(5, 60_000)} {PASSAGE} {'x' * 100_000}"),
]


@pytest.mark.parametrize("frequent_from", [16_000, 3])
def test_handles_edge_case_rows_and_frequent_passage(spark, frequent_from):
    rows = EDGE_CASE_ROWS + [
        (
            100 + seed,
            f"{generate_text(seed + 9, 7)} {replace_words(PASSAGE, seed, seed % 3)}",
        )
        for seed in range(150)
    ]

    with losing_executors(spark):
        cleaned_df = remove_repeated_passages(
            documents(spark, rows), frequent_from=frequent_from
        )

    assert_same_rows(cleaned_df, _brute_force(rows, 13))


@pytest.mark.usefixtures("as_if_huge")
def test_window_shared_by_all_documents_is_kept_only_in_first(spark):
    rows = [
        (
            seed,
            f"{generate_text(seed + 9, 3)} {generate_text(1, 13)} {generate_text(seed + 500, 3)}",
        )
        for seed in range(200)
    ]

    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), frequent_from=3),
        _brute_force(rows, 13),
    )


@pytest.mark.parametrize("is_frequent", [False, True])
def test_partitioner_emits_one_row_per_additional_copy_of_long_passage(
    spark, is_frequent
):
    passage = generate_text(1, 500)
    hashes = ngram_hashes(Words(pa.array([passage])).hashes(), 4)
    partitioner = _WindowPartitioner(
        13, 4, 8, spark.sparkContext.broadcast(hashes if is_frequent else hashes[:0])
    )

    def count_emitted_rows(copies: int) -> int:
        batch = pa.record_batch(
            {
                "doc_id": list(range(copies)),
                "variant": [0] * copies,
                "text": [passage] * copies,
            }
        )
        return sum(map(len, partitioner.send(iter([batch]))))

    assert count_emitted_rows(101) - count_emitted_rows(1) == 100


@pytest.mark.parametrize("window", [1, 6])
def test_handles_minimiser_ties_in_small_vocabulary(spark, window):
    rng = Random(0)
    rows = [
        (rng.randrange(40), " ".join(rng.choices("abc", k=rng.randrange(30))))
        for _ in range(60)
    ]

    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), window, 2),
        _brute_force(rows, window),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)), _brute_force(rows, 13)
    )
