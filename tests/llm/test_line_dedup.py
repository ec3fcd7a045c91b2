"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, product

import pytest

from reelmill.llm import line_dedup, linking
from reelmill.llm.corpus import select_texts
from reelmill.llm.line_dedup import (
    MAX_DIFFERING_BITS,
    dedupe_lines,
    fingerprint_lines,
    find_duplicate_lines,
)
from reelmill.llm.runtime import store
from tests.llm.support import make_documents, replace_random_words, make_random_text
from tests.support import components, edit_distance, create_df, collect_sorted_rows


def test_fingerprint_is_bitwise_majority_of_word_hashes(spark):
    texts = [make_random_text(count, count) for count in (1, 2, 7, 8, 300)]
    for row in fingerprint_lines(
        select_texts(make_documents(spark, *enumerate(texts)))
    ).collect():
        words = texts[row.doc_id].split()
        words_df = create_df(spark, "word string", *zip(set(words)))
        hashes = [
            h for (h,) in words_df.selectExpr("xxhash64(xxhash64(word), 1)").collect()
        ]
        expected = sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
        assert row.low % 2**64 == expected


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_LINES", 0)
    lines = [
        replace_random_words(make_random_text(14, seed % 3), seed % 3 + seed % 2, seed)
        for seed in range(90)
    ]
    chained_line = make_random_text(16, 50)
    lines += [
        chained_line := replace_random_words(chained_line, 1, seed)
        for seed in range(12)
    ] + lines[:5]
    docs_df = make_documents(
        spark, *((doc_id, "\n".join(lines[doc_id::9])) for doc_id in range(9))
    )
    fingerprints = {
        (row.doc_id, row.line_no): row
        for row in fingerprint_lines(select_texts(docs_df)).collect()
    }

    def is_match(left: tuple, right: tuple) -> bool:
        bit_diffs = [
            (fingerprints[left][half] ^ fingerprints[right][half]) % 2**64
            for half in ("high", "low")
        ]
        a, b = (
            lines[doc_id + 9 * line_no].split() for doc_id, line_no in (left, right)
        )
        return (
            any(
                bits >> shift & 0xFF == 0
                for bits in bit_diffs
                for shift in range(0, 64, 8)
            )
            and sum(bits.bit_count() for bits in bit_diffs) <= MAX_DIFFERING_BITS
            and 100 * edit_distance(a, b) <= 15 * max(len(a), len(b))
        )

    groups = components(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if is_match(*pair)),
    )
    expected = [
        (*line_key, min(group))
        for line_key, group in groups.items()
        if line_key != min(group)
    ]
    assert len(lines) - len(set(lines)) + 20 < len(expected) < len(lines) - 10
    assert collect_sorted_rows(
        find_duplicate_lines(docs_df, min_similarity=0.85, blocks=16)
    ) == sorted(expected)


def apply_random_edits(words: list[str], num_edits: int, rng: random.Random) -> str:
    """Apply random insertions, deletions and substitutions to ``words`` and return the text."""
    words = list(words)
    for _ in range(num_edits):
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        pos = rng.randint(0, len(words) - num_deleted)
        words[pos : pos + num_deleted] = make_random_text(
            num_inserted, rng.getrandbits(32)
        ).split()
    return " ".join(words)


def is_similar(left, right, threshold_pct: int) -> bool:
    max_edits = (100 - threshold_pct) * max(len(left), len(right)) // 100
    return (
        len(set(left) - set(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def find_repeats_brute_force(lines: list[str], is_match) -> list[tuple]:
    """Return the expected ``find_duplicate_lines`` rows, treating each line as a document."""
    ids = range(len(lines))
    edges = ((a, b) for a, b in combinations(ids, 2) if is_match(lines[a], lines[b]))
    groups = components(ids, edges)
    return [
        (doc_id, 0, (min(groups[doc_id]), 0))
        for doc_id in ids
        if doc_id != min(groups[doc_id])
    ]


@pytest.mark.parametrize(
    ("percent", "options"), [(80, {}), (60, {"min_similarity": 0.6})]
)
def test_duplicates_depend_only_on_edit_similarity(spark, percent, options):
    rng, lines = random.Random(1), []
    for seed, length in enumerate([*range(5, 32), 50, 80] * 6):
        words = make_random_text(length, seed).split()
        if seed % 7 == 0:
            words = rng.choices(words[:2], k=length)
        max_edits = length * (100 - percent) // 100
        lines += [
            apply_random_edits(words, num_edits, rng)
            for num_edits in (0, max_edits, max_edits + 1)
        ]
    rng.shuffle(lines)
    expected = find_repeats_brute_force(
        lines, lambda a, b: is_similar(a.split(), b.split(), percent)
    )
    assert len(lines) / 3 <= len(expected) < len(lines) * 0.6
    assert (
        collect_sorted_rows(
            find_duplicate_lines(make_documents(spark, *enumerate(lines)), **options)
        )
        == expected
    )


def test_lines_that_share_only_a_common_phrase_are_not_compared(spark, monkeypatch):
    comparison_counts = []

    def spy_ends_of(pairs_df):
        comparison_counts.append(pairs_df.count())
        return linking.ends_of(pairs_df)

    monkeypatch.setattr(line_dedup, "ends_of", spy_ends_of)
    suffixes = (
        make_random_text(length, seed) for seed, length in enumerate([9, 200] * 150)
    )
    lines = [f"one of the {suffix}" for suffix in suffixes]
    lines += [
        replace_random_words(lines[0], 1, 1),
        replace_random_words(lines[1], 30, 1),
    ]
    actual = collect_sorted_rows(
        find_duplicate_lines(make_documents(spark, *enumerate(lines)))
    )
    assert actual == [(300, 0, (0, 0)), (301, 0, (1, 0))]
    assert sum(comparison_counts) < len(lines)


def test_reads_texts_once_and_skips_joins_and_comparisons_for_unrelated_lines(
    spark, monkeypatch
):
    plans = []
    probe_counts = []
    comparison_counts = []
    original_pairs = line_dedup._pairs

    def spy_store(df, *args):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return store(df, *args)

    def spy_pairs(index_df, probe_df, *args):
        probe_counts.append(probe_df.count())
        return original_pairs(index_df, probe_df, *args)

    def spy_ends_of(pairs_df):
        comparison_counts.append(pairs_df.count())
        return linking.ends_of(pairs_df)

    for name, spy in (
        ("store", spy_store),
        ("_pairs", spy_pairs),
        ("ends_of", spy_ends_of),
    ):
        monkeypatch.setattr(line_dedup, name, spy)
    lines = [
        f"{make_random_text(8, 1000 + seed // 2)} {make_random_text(192, seed)}"
        for seed in range(100)
    ]
    lines += [replace_random_words(lines[0], 40, 1)]
    assert collect_sorted_rows(
        find_duplicate_lines(make_documents(spark, *enumerate(lines)))
    ) == [(100, 0, (0, 0))]
    assert sum("split(text" in plan for plan in plans) == 1
    assert sum(probe_counts) < 20 * len(lines)
    assert sum(comparison_counts) == 1


def test_low_overlap_lines_skip_fingerprinting_and_window_lookup(spark, monkeypatch):
    input_counts = []

    def make_spy(func):
        def spy(df, *args):
            input_counts.append(df.count())
            return func(df, *args)

        return spy

    for name in ("_simhashes", "_shared_windows"):
        monkeypatch.setattr(line_dedup, name, make_spy(getattr(line_dedup, name)))
    lines = [
        f"{make_random_text(12, 1000 + seed // 4)} {make_random_text(88, seed)}"
        for seed in range(100)
    ]
    lines += [replace_random_words(lines[0], 20, 1), lines[5]]
    actual = collect_sorted_rows(
        find_duplicate_lines(make_documents(spark, *enumerate(lines)))
    )
    assert actual == [(100, 0, (0, 0)), (101, 0, (5, 0))]
    assert input_counts == [2, 2]


@pytest.mark.parametrize("percent", [50, 70, 80, 95])
def test_overlap_filter_keeps_similar_pairs_regardless_of_edit_positions(
    spark, monkeypatch, percent
):
    # Treat buckets of three as oversized, so a third line puts some of a pair's windows in them.
    for name, value in (("_COUNT_EVERY", 1), ("HUGE_CROWDS", 1), ("CROWD", 3)):
        monkeypatch.setattr(line_dedup, name, value)
    edit_rate, paired_lines, suffix_lines, unrelated_lines = (
        (100 - percent) * 10_000,
        [],
        [],
        [],
    )
    width = line_dedup._block_width(edit_rate)
    for n, (length, start, use_deletions) in enumerate(
        product(range(5, 90), range(width), (0, 1))
    ):
        tokens = list(range(1_000 * n + 1, 1_000 * n + 1 + length))
        edited_tokens = tokens[start::width][: length * (100 - percent) // 100]
        replaced = [-token if token in edited_tokens else token for token in tokens]
        paired_lines += [
            tokens,
            [token for token in replaced if token > 0 or not use_deletions],
        ]
        suffix_lines += [tokens[length * 9 // 10 :]] * (n % 3 == 0)
        # A line shorter than the window width can appear in full in two of its own windows.
        unrelated_lines += [[token + 500 for token in tokens]] * (length >= width)
    rows = (
        (node, tokens, len(tokens), False)
        for node, tokens in enumerate(paired_lines + unrelated_lines + suffix_lines)
    )
    sequences_df = create_df(
        spark, "node long, units array<int>, length int, spelled boolean", *rows
    )
    candidates_df = line_dedup._filter_by_window_overlap(
        sequences_df,
        edit_rate,
        sum(map(len, paired_lines + unrelated_lines + suffix_lines)),
    )
    assert collect_sorted_rows(
        candidates_df.where(f"node < {len(paired_lines + unrelated_lines)}")
    ) == list(zip(range(len(paired_lines))))


def test_shared_windows_keeps_every_window_matching_a_block(spark):
    # Runs of a single token fill buckets of all sizes, including some too large for the marker lists.
    sizes = (5, 6, 11, 12, 35, 36, 200, 600, 2_100, 3_000, 40_000)
    rng, lines = random.Random(5), [[size] * size for size in sizes]
    lines += [rng.choices(range(-9, 0), k=rng.randint(4, 40)) for _ in range(200)]
    rows = ((node, tokens, len(tokens), False) for node, tokens in enumerate(lines))
    sequences_df = create_df(
        spark, "node long, units array<long>, length int, spelled boolean", *rows
    )
    windows = line_dedup._hash_windows(sequences_df, 200_000).collect()
    bucket_sizes = Counter(window.bucket for window in windows)
    matched_buckets = {
        window.bucket
        for window in windows
        if window.at % 4 == 0 and bucket_sizes[window.bucket] > 1
    }
    expected = sorted(window for window in windows if window.bucket in matched_buckets)
    assert sum(sizes) < len(expected) < len(windows) - 1_000
    shared_df = line_dedup._shared_windows(sequences_df, 200_000, len(windows))
    assert sorted(shared_df.collect()) == expected


def test_shared_passage_does_not_cause_quadratic_candidate_pairs(spark, monkeypatch):
    pair_counts = []

    def spy_linked_groups(members_df, *args, **kwargs):
        bucket_sizes_df = members_df.groupBy("bucket").count()
        pair_counts.append(
            bucket_sizes_df.selectExpr("sum(count * (count - 1) div 2)").first()[0]
        )
        return linking.linked_groups(members_df, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "linked_groups", spy_linked_groups)
    passage = make_random_text(50, 1000)
    lines = [
        f"{make_random_text(10, seed)} {passage} {make_random_text(10, seed + 500)}"
        for seed in range(300)
    ]
    # Edit every block outside the passage, so this pair can only match through oversized buckets.
    edit_positions = [*range(0, 10, 3), *range(60, 70, 3)]
    lines += [
        " ".join(
            "x" if pos in edit_positions else word
            for pos, word in enumerate(lines[7].split())
        )
    ]
    assert collect_sorted_rows(
        find_duplicate_lines(make_documents(spark, *enumerate(lines)))
    ) == [(300, 0, (7, 0))]
    assert sum(pair_counts) < 10 * len(lines)


def test_finds_all_matches_with_shared_passages_and_repeated_words(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_COUNT_EVERY", 1)
    monkeypatch.setattr(line_dedup, "CROWD", 2)
    rng = random.Random(4)
    vocabulary = make_random_text(12, 1).split()
    lines = []
    for seed in range(150):
        extra_words = rng.choices(vocabulary, k=rng.randint(3, 9))
        split_pos = rng.choice([0, 2, len(extra_words)])
        lines += [
            apply_random_edits(
                [
                    *extra_words[:split_pos],
                    *make_random_text(16, seed % 3).split(),
                    *extra_words[split_pos:],
                ],
                seed % 2,
                rng,
            )
        ]
    for _ in range(90):
        runs = ([word] * rng.randint(4, 12) for word in rng.sample(vocabulary[:5], 3))
        lines += [" ".join(word for run in runs for word in run)]
    expected = find_repeats_brute_force(
        lines, lambda a, b: is_similar(a.split(), b.split(), 80)
    )
    assert len(lines) * 0.15 < len(expected) < len(lines) * 0.7
    assert (
        collect_sorted_rows(
            find_duplicate_lines(make_documents(spark, *enumerate(lines)))
        )
        == expected
    )


def test_finds_all_matches_when_most_blocks_are_in_oversized_buckets(
    spark, monkeypatch
):
    monkeypatch.setattr(line_dedup, "_COUNT_EVERY", 1)
    monkeypatch.setattr(line_dedup, "CROWD", 2)
    rng, lines = random.Random(3), []
    for seed, length in enumerate([*range(5, 45), 80] * 2):
        words = make_random_text(length, seed).split()
        edit_positions = rng.sample(range(0, length, 4), length // 5)
        lines += [
            " ".join(
                "x" if pos in edit_positions else word for pos, word in enumerate(words)
            )
        ]
        lines += [
            " ".join(
                word for pos, word in enumerate(words) if pos - 1 not in edit_positions
            )
        ]
        lines += [
            apply_random_edits(words, num_edits, rng)
            for num_edits in (0, length // 5 + 1)
        ]
    expected = find_repeats_brute_force(
        lines, lambda a, b: is_similar(a.split(), b.split(), 80)
    )
    assert (
        collect_sorted_rows(
            find_duplicate_lines(make_documents(spark, *enumerate(lines)))
        )
        == expected
    )


def test_lines_with_few_words_use_character_edit_distance(spark):
    # Synthetic test data; the typos are intentional.
    lines = ["all rights reserved", "all rihgts reserved", "all rights", "cat", "cut"]
    lines += [
        "今日は天気が良いので公園へ行きます",
        "今日は天気が悪いので公園へ行きます",
        "明日は雨です",
    ]
    rng = random.Random(2)
    word_lists = (
        "".join(rng.choices("abé ", k=rng.randint(4, 16))).split() for _ in range(400)
    )
    lines += [" ".join(words) for words in word_lists if 0 < len(words) < 5]
    expected = find_repeats_brute_force(lines, lambda a, b: is_similar(a, b, 80))
    assert [doc_id for doc_id, _, _ in expected if doc_id < 8] == [1, 6]
    assert (
        collect_sorted_rows(
            find_duplicate_lines(make_documents(spark, *enumerate(lines)))
        )
        == expected
    )


def test_lines_without_letters_require_exact_match_and_blank_lines_are_kept(spark):
    # The dates and phone numbers are synthetic.
    shared_lines = "2020-01-31\n+1 555 0100"
    blank_lines = "\n \t\r\n\u3000"
    similar_lines = "2020-01-30\n+1 555 0101"
    docs_df = make_documents(
        spark,
        (1, f"{shared_lines}\n{blank_lines}"),
        (2, f"{shared_lines}\n{blank_lines}\n{similar_lines}"),
    )
    assert collect_sorted_rows(dedupe_lines(docs_df)) == [
        (1, f"{shared_lines}\n{blank_lines}", 5, 0),
        (2, f"{blank_lines}\n{similar_lines}", 7, 2),
    ]


def test_removes_only_duplicate_lines_and_uses_no_python_udfs(spark, monkeypatch):
    plans = []

    def spy_store(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return store(df)

    for module in (line_dedup, linking):
        monkeypatch.setattr(module, "store", spy_store)
    paragraph = make_random_text(300, 1)
    long_line = make_random_text(40_000, 2)
    reversed_paragraph = " ".join(reversed(paragraph.split()))
    docs_df = make_documents(
        spark,
        (1, f"Page 1 of 20\n\n---\n{paragraph}\nown line\nown line"),
        (
            2,
            f"PAGE 17 of 20.\r\n\n---\n{replace_random_words(paragraph, 1, 1)}\n{reversed_paragraph}\n",
        ),
        (3, None),
        (4, ""),
        *[(5, "own line\nfive")] * 2,
        (None, "own line"),
        (6, long_line),
        (7, replace_random_words(long_line, 3, 1)),
        (8, "inserted " + paragraph),
    )
    assert collect_sorted_rows(dedupe_lines(docs_df)) == [
        (None, "own line", 1, 0),
        (1, f"Page 1 of 20\n\n---\n{paragraph}\nown line", 6, 1),
        (2, f"\n{reversed_paragraph}\n", 6, 3),
        (3, "", 1, 0),
        (4, "", 1, 0),
        (5, "five", 2, 1),
        (6, long_line, 1, 0),
        (7, "", 1, 1),
        (8, "", 1, 1),
    ]
    assert plans and not re.search("Python|InArrow|InPandas", "".join(plans))


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(dedupe_lines(make_documents(spark))) == []


def test_rejects_odd_block_count(spark):
    with pytest.raises(ValueError, match="blocks"):
        dedupe_lines(make_documents(spark), blocks=5)
