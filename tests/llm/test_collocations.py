"""Check phrase counts and collocations against brute-force n-gram counting. All texts are synthetic."""

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from daybars.llm import collocations, counters, phrase_counts
from daybars.llm.collocations import mine_collocations
from daybars.llm.phrase_counts import frequent_phrases
from daybars.llm.phrase_schedule import Schedule, get_phrase_slots
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    make_edge_case_documents,
    prose,
    table,
    with_clashing_columns,
)

SCHEMA = "lang string, text string"
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def count_ngrams(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER_CASE)
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:end])
                    ] += 1
    return counts


def brute_force(counts, min_count, per_language):
    candidates = [
        (lang, phrase)
        for (lang, phrase), count in counts.items()
        if count >= min_count and " " in phrase
    ]
    rows = []
    for lang, phrase in candidates:
        count, words = counts[lang, phrase], phrase.split(" ")
        containing_phrases = {
            other
            for other_lang, other in candidates
            if other_lang == lang and f" {phrase} " in f" {other} "
        }
        splits = []
        for split_idx in range(1, len(words)):
            left_count = counts[lang, " ".join(words[:split_idx])]
            right_count = counts[lang, " ".join(words[split_idx:])]
            splits.append(
                (
                    2_000_000 * count // (left_count + right_count),
                    split_idx,
                    left_count,
                    right_count,
                )
            )
        score, *weakest_split = min(splits)
        if not any(
            100 * counts[lang, longer] >= 80 * count
            for longer in containing_phrases - {phrase}
        ):
            rows.append((lang, phrase, count, *weakest_split, counts[lang, ""], score))
    ranks, ranked = Counter(), []
    for lang, *rest in sorted(
        rows, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked += [(lang, ranks[lang], *rest)] * (ranks[lang] <= per_language)
    return ranked


def generate_corpus(seed, num_texts=120):
    """Generate texts from a small vocabulary and a few fixed phrases, so many phrase counts are near the threshold."""
    rng = random.Random(seed)
    vocabulary = [
        *"a A b É é 😀 ｚ c-d \x00 x\xa0y".split(" "),
        "w" * 8,
        "w" * 9,
        "w" * 40,
        "New York",
        "at my old town inn",
    ]
    separators = [*"      \t.,;:!?\n\v\f\r", "  ", " \t ", *" " * 30]
    languages = ["en", "en", "EN", None, "und", "", "a b\nc"]

    def generate_text():
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randrange(60))
        ) + rng.choice(vocabulary)

    return [(rng.choice(languages), generate_text()) for _ in range(num_texts)]


def count_keys(tables):
    return Counter(
        key.partition(b"\n")[0].decode()
        for part in tables
        for key in part["key"].to_pylist()
    )


def test_phrase_is_counted_for_one_cycle_once_both_subphrases_are_frequent():
    schedule = Schedule.for_words(shards=3, max_words=3, bits=20)
    for step, frequent in (
        (1, ["a", "b"]),
        (2, ["c", "a b", "a"]),
        (4, ["b c"]),
        (5, ["a b c", "b c"]),
    ):
        slots = np.isin(
            np.arange(2**20), get_phrase_slots("en", pa.array(frequent), 3, 20)
        )
        schedule = schedule.extended(slots, step)
    texts = pa.array(["a b c d", "a, b"])
    counts_by_step = [
        count_keys(schedule.active_phrases("en", texts, step, 1)) for step in range(9)
    ]
    active_steps = {
        phrase: [step for step in range(9) if phrase in counts_by_step[step]]
        for phrase in sum(counts_by_step, Counter())
    }
    assert active_steps == dict.fromkeys(["", *"abcd"], [0, 1, 2]) | {
        "a b": [1, 2, 3],
        "b c": [2, 3, 4],
        "a b c": [4, 5, 6],
    }
    assert schedule.last_step == 6 and counts_by_step[2]["a b"] == 1
    assert "a b" not in count_keys(schedule.active_phrases("de", texts, 2, 1))


def test_packed_counters_aggregate_in_bounded_memory_and_emit_hot_key_once_per_task(
    monkeypatch,
):
    monkeypatch.setattr(counters, "BYTES_IN_MEMORY", 6_000)
    texts = [prose(random.Random(seed), 100) + " the" * 50 for seed in range(40)]
    schedule = Schedule.for_words(1, 1, 4)
    parts = [
        part
        for text in texts
        for part in schedule.active_phrases("en", pa.array([text]), 0, bucket_bits=5)
    ]
    packed = pa.Table.from_batches(counters.combine_counters(parts)).sort_by("bucket")
    assert (
        sum(
            keys.split(counters.KEY_TERMINATOR).count(b"the\nen")
            for keys in packed["keys"].to_pylist()
        )
        == 1
    )
    totals = [*counters.reduce_counters(iter(packed.to_batches(10)))]
    word_counts = count_ngrams([("en", text) for text in texts], 1)
    expected = [
        (f"{word}\nen".encode() + counters.KEY_TERMINATOR, count)
        for (_, word), count in word_counts.items()
    ]
    assert_rows_equal(pa.concat_tables(totals).select(["key", "uses"]), expected)
    assert max(map(len, totals)) < 400 < len(expected)


@pytest.mark.parametrize(
    ("shards", "max_words", "bits"), [(1, 4, 26), (3, 3, 26), (2, 5, 3)]
)
def test_counts_are_exact_regardless_of_shard_count_and_schedule_saturation(
    spark, shards, max_words, bits
):
    rows = generate_corpus(shards)
    expected = [
        (*key, count)
        for key, count in count_ngrams(rows, max_words).items()
        if count >= 4
    ]
    assert_rows_equal(
        frequent_phrases(table(spark, rows, SCHEMA), 4, max_words, shards, bits),
        expected,
    )


def test_counts_are_exact_with_multi_stage_shuffle(spark, like_a_cluster, monkeypatch):
    monkeypatch.setattr(counters, "RANGE_BITS", 3)
    monkeypatch.setattr(phrase_counts, "TEXT_BYTES_PER_BUCKET", 200)
    rows = generate_corpus(4)
    expected = [
        (*key, count) for key, count in count_ngrams(rows, 2).items() if count >= 4
    ]
    assert_rows_equal(
        frequent_phrases(table(spark, rows, SCHEMA), 4, 2, shards=2), expected
    )


def test_collocations_match_brute_force_on_edge_cases(
    spark, like_a_cluster, dying_once, monkeypatch
):
    monkeypatch.setattr("daybars.operators.skew.BROADCAST_ROWS", 50)
    rows = [
        *generate_corpus(0),
        *(("xx", text) for _, text in make_edge_case_documents()),
        *[("en", "so so so so so. ｚ q, 😀 r")] * 40,
    ]
    result_df = mine_collocations(
        with_clashing_columns(dying_once(table(spark, rows, SCHEMA))),
        min_count=8,
        per_language=25,
    )
    assert_rows_equal(result_df, brute_force(count_ngrams(rows, 4), 8, 25))


def test_scores_avoid_int64_overflow_and_subsumption_threshold_is_inclusive(
    spark, monkeypatch
):
    base_counts = {
        "": 90,
        "a": 50,
        "b": 50,
        "c": 50,
        "d": 9,
        "a b": 10,
        "b c": 10,
        "a b c": 8,
        "c d": 5,
        "b c d": 3,
    }
    counts = Counter(
        {
            ("en", phrase): count * 10**15 + (phrase == "b c")
            for phrase, count in base_counts.items()
        }
    )
    counts_df = table(
        spark,
        [(*key, count) for key, count in counts.items()],
        "lang string, phrase string, uses long",
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    result_df = mine_collocations(counts_df)
    assert_rows_equal(result_df, brute_force(counts, 30, 2000))
    assert_rows_equal(
        result_df.select("phrase", "cut"),
        [("a b c", 1), ("b c", 1), ("c d", 1), ("b c d", 1)],
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", ""), ("en", " . ")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert mine_collocations(table(spark, rows, SCHEMA)).isEmpty()
