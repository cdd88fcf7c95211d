"""Tests for fuzzy line deduplication against a brute-force pairwise reference. All texts are synthetic."""

import random
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import chain, combinations, product

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from tallyweek.llm import line_dedup
from tallyweek.llm.edit_distance import within_edit_distance
from tallyweek.llm.line_dedup import dedup_lines
from tallyweek.llm.simhash import HASH_BITS, SimHashSearch
from tallyweek.llm.text import normalize_text
from tallyweek.operators.frames import create_small_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    apply_random_edits,
    find_connected_components,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import Site, assert_rows_equal, collect_rows


def plain(line: str) -> str:
    return regex.sub(r"[^\p{L}\p{N}\p{M}]+", " ", line).strip().lower()


def edit_distance(left: str, right: str) -> int:
    code_points = np.array([ord(char) for char in right])
    offsets = np.arange(len(right) + 1)
    row = offsets
    for i, char in enumerate(left, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def test_normalize_text_separates_alphanumeric_runs_with_single_spaces(spark):
    lines = list(map("".join, product(["", " ", ",", "\t", "A", "é", "7"], repeat=4)))
    lines_df = create_small_df(spark, zip(lines), "line string")
    assert_rows_equal(
        lines_df.select("line", normalize_text("line")), zip(lines, map(plain, lines))
    )


def test_normalize_text_handles_unicode_and_very_long_lines(spark):
    lines = [
        "Привет,  мир",
        "नमस्ते दुनिया।",
        "x😀𠀀 😀 e\u0301 ½",
        100_000 * "ab é7 ",
        100_000 * " ," + "a",
    ]
    lines_df = create_small_df(spark, enumerate(lines), "number int, line string")
    assert_rows_equal(
        lines_df.select("number", normalize_text("line")), enumerate(map(plain, lines))
    )


def extract_char_ngrams(line: str, ngram_size: int | None) -> set[str]:
    if ngram_size is None:
        return set(line.split())
    return {
        f" {word} "[i : i + ngram_size]
        for word in line.split()
        for i in range(max(len(word) + 3 - ngram_size, 1))
    }


@pytest.mark.parametrize("gram", [None, 5])
def test_simhash_bits_are_majority_vote_of_distinct_features(spark, gram):
    rng = random.Random(0)
    lines = [
        "a",
        "one two",
        "one two one three",
        *(" ".join(generate_random_words(rng, length)) for length in (40, 41, 6_000)),
    ]
    features = [
        (line_id, feature)
        for line_id, line in enumerate(lines)
        for feature in extract_char_ngrams(line, gram)
    ]
    hash_columns = (F.xxhash64(F.lit(seed), F.xxhash64("feature")) for seed in range(4))
    hashes = np.array(
        collect_rows(
            create_small_df(spark, features, "number int, feature string").select(
                "number", *hash_columns
            )
        )
    )

    def compute_simhash(feature_hashes: np.ndarray) -> int:
        return sum(
            int((feature_hashes >> bit & 1).mean() > 0.5) << bit for bit in range(60)
        )

    signatures_df = SimHashSearch(gram).sign(
        create_small_df(spark, enumerate(lines), "number int, line string")
    )
    assert_rows_equal(
        signatures_df,
        [
            (i, tuple(map(compute_simhash, hashes[hashes[:, 0] == i, 1:].T)))
            for i in range(len(lines))
        ],
    )


@pytest.mark.parametrize("line_count", [1_000, 10**6, 10**11])
def test_blocks_satisfy_width_and_recall_bounds_at_any_scale(line_count):
    rng, search = random.Random(0), SimHashSearch()
    blocks = search.blocks(line_count)

    def has_matching_block(differing_bits) -> bool:
        diff_mask = sum(1 << bit for bit in differing_bits)
        return any(not block & diff_mask for block in blocks)

    (width,) = {block.bit_count() for block in blocks}
    assert 2**width >= 64 * line_count
    assert all(
        has_matching_block(rng.sample(range(HASH_BITS), HASH_BITS // width - 1))
        for _ in range(200)
    )
    match_count = sum(
        has_matching_block(
            bit for bit in range(HASH_BITS) if rng.random() < search.differing
        )
        for _ in range(2_000)
    )
    assert match_count >= 0.88 * 2_000


def test_within_edit_distance_matches_reference(spark):
    rng, cases = random.Random(3), []
    for length in [0, 1, *rng.choices(range(90), k=150)]:
        left = right = " ".join(generate_random_words(rng, length))
        for _ in range(rng.randint(0, 5)):
            position = rng.randint(0, len(right))
            right = (
                right[:position]
                + "😀 x" * rng.choice([0, 0, 1, 40])
                + right[position + rng.choice([0, 1, 7, 150]) :]
            )
        distance = int(edit_distance(left, right))
        cases += [
            (left, right, limit, distance <= limit)
            for limit in (max(distance - 1, 0), distance)
        ]
    pairs_df = create_small_df(
        spark, [case[:3] for case in cases], "left string, right string, limit int"
    )
    assert_rows_equal(
        pairs_df.withColumn(
            "within", within_edit_distance(*map(F.col, pairs_df.columns))
        ),
        cases,
    )


def test_dedup_lines_matches_brute_force(spark, eager_salting):
    rng = random.Random(1)
    bases = [
        generate_random_words(rng, length) for length in (3, 8, 20, 40, 40, 60, 90)
    ]
    line_pool = [
        " ".join(apply_random_edits(rng, base, min(edit_count, len(base))))
        for base in bases
        for edit_count in (0, 1, 1, 1, 2, 4, 9)
    ]
    line_pool += [" ".join(rng.sample(base, len(base))) for base in bases] + [
        "",
        "---",
        line_pool[0].upper() + "!\r",
    ]
    docs = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 6))))
        for doc_id in range(60)
    ]

    lines = sorted(
        {plain(line) for _, text in docs for line in text.split("\n")} - {""}
    )
    candidates = list(combinations(lines, 2))
    similar_pairs = [
        pair for pair in candidates if 10 * edit_distance(*pair) <= max(map(len, pair))
    ]
    assert 0 < len(similar_pairs) < len(candidates)
    components = find_connected_components(lines, similar_pairs)
    seen = set()
    expected = []
    for doc_id, text in docs:
        retained_lines, removed_positions = [], []
        for position, line in enumerate(text.split("\n")):
            if plain(line) in seen:
                removed_positions.append(position)
            else:
                retained_lines.append(line)
                seen |= components.get(plain(line), set())
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(retained_lines) + len(removed_positions),
                tuple(removed_positions),
            )
        )
    assert_rows_equal(dedup_lines(make_documents_df(spark, docs)), expected)


def test_removes_most_single_typo_duplicates_and_keeps_originals(spark):
    rng = random.Random(2)
    originals = [generate_random_words(rng, 80) for _ in range(200)] + [
        generate_random_words(rng, 20_000)
    ]
    near_duplicates = [[*words[:7], words[7] + "x", *words[8:]] for words in originals]
    result_rows = collect_rows(
        dedup_lines(
            make_documents_df(
                spark, enumerate(map(" ".join, originals + near_duplicates))
            )
        )
    )
    removed_ids = {row.doc_id for row in result_rows if row.removed_lines}
    assert (
        min(removed_ids) >= len(originals)
        and len(removed_ids) >= 0.9 * len(near_duplicates)
        and 401 in removed_ids
    )


def add_typos(
    rng: random.Random, line: str, chars_per_edit: int, edit_type: str
) -> str:
    """Return the line with one synthetic edit per ``chars_per_edit`` characters."""
    edit_count = len(line) // chars_per_edit
    chars = list(line)
    if edit_type == "cut":
        # Avoid a leading space: normalization would strip it, adding one extra edit.
        return line[edit_count - (line[edit_count] == " ") :]
    positions = (
        rng.sample(range(len(line)), edit_count)
        if edit_type == "scattered"
        else range(1, edit_count * chars_per_edit, chars_per_edit)
    )
    for position in positions:
        edits = {"changed": "0", "dropped": "", "added": "0" + chars[position]}
        chars[position] = edits.get(edit_type, rng.choice(list(edits.values())))
    return "".join(chars)


@pytest.mark.parametrize(
    ("min_similarity", "step", "differing", "each"),
    [(0.9, 10, 0.3, 200), (0.8, 5, 0.4, 30)],
)
def test_removes_lines_at_similarity_threshold_for_all_lengths(
    spark, min_similarity, step, differing, each
):
    """Use n-gram features, which are required when nearly every word contains a typo."""
    rng = random.Random(4)
    search = SimHashSearch(gram=3, differing=differing, recall=0.95, spare_bits=0)
    cases = each * list(
        product(
            (2, 4, 10, 30, 100), ("changed", "dropped", "added", "scattered", "cut")
        )
    )
    originals = [" ".join(generate_random_words(rng, length)) for length, _ in cases]
    near_duplicates = [
        add_typos(rng, line, step, edit_type)
        for line, (_, edit_type) in zip(originals, cases)
    ]
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(originals + near_duplicates)),
        min_similarity,
        search,
    )
    removed_indices = [
        row.doc_id - len(cases)
        for row in collect_rows(
            result_df.filter("size(removed_lines) > 0").select("doc_id")
        )
    ]
    assert min(removed_indices) >= 0
    removed_counts = Counter(cases[i] for i in removed_indices)
    assert {
        case: removed_counts[case]
        for case in cases
        if removed_counts[case] < 0.9 * each
    } == {}


def find_similar_line_pairs(lines: list[str]) -> list[tuple[str, str]]:
    """Return all pairs with similarity >= 0.9. ``lines`` must be sorted by ascending length.

    Candidates are pruned by shared 5-gram count, since one edit changes at most five 5-grams.
    """
    inverted_index = defaultdict(list)
    similar_pairs = []
    for line_id, longer in enumerate(lines):
        max_edits, ngrams = len(longer) // 10, {
            longer[i : i + 5] for i in range(len(longer) - 4)
        }
        start = bisect_left(lines, len(longer) - max_edits, key=len)
        shared_counts = Counter(
            chain.from_iterable(
                inverted_index[ngram][bisect_left(inverted_index[ngram], start) :]
                for ngram in ngrams
            )
        )
        candidates = (
            lines[other_id]
            for other_id in range(start, line_id)
            if shared_counts.get(other_id, 0) >= len(ngrams) - 5 * max_edits
        )
        similar_pairs += [
            (longer, candidate)
            for candidate in candidates
            if max_edits and edit_distance(longer, candidate) <= max_edits
        ]
        for ngram in ngrams:
            inverted_index[ngram].append(line_id)
    return similar_pairs


def test_reaches_90_percent_recall_without_false_positives_on_corpus_lines(
    spark, large_site
):
    docs = Site(large_site.folder.with_name("sf0.01")).rows("documents")
    lines = sorted(
        sorted({plain(line) for doc in docs for line in doc.text.split("\n")} - {""}),
        key=len,
    )
    similar_pairs = find_similar_line_pairs(lines)
    line_ids = {line: i for i, line in enumerate(lines)}
    duplicate_ids = {
        line_ids[line]
        for line, component in find_connected_components(lines, similar_pairs).items()
        if line_ids[line] > min(map(line_ids.get, component))
    }
    result_df = dedup_lines(make_documents_df(spark, enumerate(lines))).filter(
        "size(removed_lines) > 0"
    )
    removed_ids = {row.doc_id for row in collect_rows(result_df.select("doc_id"))}
    assert (
        len(duplicate_ids) > 100
        and removed_ids <= duplicate_ids
        and len(removed_ids) >= 0.9 * len(duplicate_ids)
    )


def test_lines_with_same_words_always_reach_edit_distance_check(spark):
    words = [
        "".join(random.Random(seed).choices("abcdefghijklmnop", k=6))
        for seed in range(24)
    ]
    words_first = " ".join(words + 2_400 * ["0"])
    interleaved = " ".join(word + 100 * " 0" for word in words)
    result_df = dedup_lines(
        make_documents_df(spark, enumerate([words_first, interleaved]))
    )
    assert_rows_equal(result_df.select("doc_id", "removed_lines"), [(0, ()), (1, (0,))])


def test_within_edit_distance_skips_common_prefix_and_suffix(spark):
    """A full alignment of these lines would take hours."""
    rng = random.Random(5)
    common, left_middle, right_middle = (
        " ".join(generate_random_words(rng, length)) for length in (150_000, 400, 400)
    )
    distance = int(edit_distance(left_middle, right_middle))
    cases = [
        (common + left_middle + common, common + right_middle + common, limit)
        for limit in (distance - 1, distance)
    ]
    pairs_df = create_small_df(spark, cases, "left string, right string, limit int")
    result_df = pairs_df.select(
        "limit", within_edit_distance(*map(F.col, pairs_df.columns))
    )
    assert_rows_equal(result_df, [(distance - 1, False), (distance, True)])


def test_within_edit_distance_handles_long_lines_with_different_suffixes(spark):
    """The suffixes have no characters in common, so each of the 30,000 positions costs one edit."""
    left = " ".join(generate_random_words(random.Random(7), 30_000))[:200_000]
    right = left[:170_000] + "".join(random.Random(8).choices("0123456789", k=30_000))
    cases = [(left, right, limit) for limit in (20_000, 30_000)]
    pairs_df = create_small_df(spark, cases, "left string, right string, limit int")
    assert_rows_equal(
        pairs_df.select("limit", within_edit_distance(*map(F.col, pairs_df.columns))),
        [(20_000, False), (30_000, True)],
    )


def test_comparison_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    """Each variant has one to three unique words, so pairs of the most edited ones fall just below the threshold."""
    comparison_counts = Counter()
    original_with_both_ends = line_dedup.with_both_ends

    def count_comparisons(pairs, nodes, columns, *weight):
        comparison_counts[cluster_size] += pairs.count() if weight else 0
        return original_with_both_ends(pairs, nodes, columns, *weight)

    monkeypatch.setattr(line_dedup, "with_both_ends", count_comparisons)
    base = generate_random_words(rng := random.Random(6), 45)
    for cluster_size in (400, 2_000):
        variants = [
            " ".join(apply_random_edits(rng, base, rng.randint(1, 3)))
            for _ in range(cluster_size)
        ]
        assert (
            dedup_lines(make_documents_df(spark, enumerate(variants)))
            .filter("text <> ''")
            .count()
            <= cluster_size / 100
        )
    assert (
        comparison_counts[2_000] < 6 * comparison_counts[400]
        and comparison_counts[2_000] < 5 * 2_000
    )


def test_all_blocks_are_searched_with_far_fewer_rows_than_postings(spark, monkeypatch):
    counts = Counter()
    original_likely_shared = line_dedup.likely_shared

    def count_rows_and_buckets(nodes, build_postings, *limits):
        rows = build_postings(nodes).drop(*nodes.columns).collect()
        counts.update(rows=len(rows), buckets=len(set(chain.from_iterable(rows))))
        return original_likely_shared(nodes, build_postings, *limits)

    monkeypatch.setattr(line_dedup, "likely_shared", count_rows_and_buckets)
    search = SimHashSearch(spare_bits=26)
    dedup_lines(
        make_documents_df(
            spark, [(0, " ".join(generate_random_words(random.Random(9), 40)))]
        ),
        search=search,
    )
    assert (
        counts["buckets"] == len(search.blocks(1))
        and counts["rows"] <= counts["buckets"] / 8
    )


def test_two_line_buckets_are_linked_without_materializing_postings(spark, monkeypatch):
    posting_counts = []
    original_connected_groups = line_dedup.connected_groups

    def count_pair_postings(postings, *args, **kwargs):
        posting_counts.append(postings.filter("size = 2").count())
        return original_connected_groups(postings, *args, **kwargs)

    monkeypatch.setattr(line_dedup, "connected_groups", count_pair_postings)
    rng = random.Random(10)
    originals = [generate_random_words(rng, 60) for _ in range(50)]
    near_duplicates = [[words[1], words[0], *words[2:]] for words in originals]
    result_df = dedup_lines(
        make_documents_df(spark, enumerate(map(" ".join, originals + near_duplicates)))
    )
    assert_rows_equal(
        result_df.filter("size(removed_lines) > 0").select("doc_id"),
        zip(range(50, 100)),
    )
    assert posting_counts == [0]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (None, "same\nlate"),
        (3, "Same.\n\n**\n**\nlate"),
        *2 * [(2, "same\nsame\n")],
        (4, None),
        (5, ""),
        (6, "same"),
    ]
    result_df = dedup_lines(
        with_conflicting_columns(make_documents_df(spark, rows), "N_LINES", "removed")
    )
    assert_conflicting_columns_preserved(result_df, "removed")
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "removed_lines"),
        [
            (None, "", 2, (0, 1)),
            (3, "\n**\n**\nlate", 5, (0,)),
            *2 * [(2, "same\n", 3, (1,))],
            (4, None, 0, ()),
            (5, "", 1, ()),
            (6, "", 1, (0,)),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(dedup_lines(make_documents_df(spark, [])), [])
