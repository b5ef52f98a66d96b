"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from plaintlake.llm import jaccard, queries
from plaintlake.llm.jaccard import JaccardJoin
from tests import brute_force
from tests.helpers import assert_same_rows, collect_rows, many_small_tasks
from tests.llm import corpora


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and min(len(left), len(right)) >= 0.5 * max(len(left), len(right))
        if Fraction(overlap := len(left & right), len(left) + len(right) - overlap)
        >= threshold
    ]
    roots = brute_force.connected_components(range(len(rows)), edges)
    min_doc_ids = {}
    for index, (doc_id, _) in sorted(
        enumerate(rows), key=lambda row: (row[1][0] is None, row[1][0])
    ):
        min_doc_ids.setdefault(roots[index], doc_id)
    sizes = Counter(roots.values())
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_set),
            "component_id": min_doc_ids[roots[i]],
            "component_size": sizes[roots[i]],
        }
        for i, ((doc_id, _), shingle_set) in enumerate(zip(rows, shingle_sets))
    ]


def test_near_duplicate_components_match_brute_force(spark, corpus_dir):
    expected = brute_force_components(corpora.read(corpus_dir), 3, Fraction(9, 10))
    assert_same_rows(queries.near_duplicate_components(spark, corpus_dir), expected)


@pytest.mark.parametrize("orders, counter_bits", [(1, 1), (4, 12)])
def test_overlapping_sets_near_threshold_match_brute_force(spark, orders, counter_bits):
    rng = random.Random(orders)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnop", rng.randint(4, 10))))
        for doc_id in range(250)
    ]
    with many_small_tasks(spark, batch_rows=31):
        result = JaccardJoin(1, 0.8, orders, counter_bits).run(
            corpora.create_documents_df(spark, rows)
        )
    expected = brute_force_components(rows, 1, Fraction(4, 5))
    assert 20 < len({row["component_id"] for row in expected}) < 230
    assert_same_rows(result.members.select(*expected[0]), expected)
    shingle_sets = {
        row["set_id"]: shingles(rows[row["doc_id"]][1], 1)
        for row in collect_rows(result.members)
    }
    for a, b, similarity in result.links.collect():
        assert (
            similarity
            == len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b])
            >= 0.8
        )


def test_all_links_returns_every_similar_pair_of_distinct_sets(spark):
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijkl", rng.randint(7, 11))))
        for doc_id in range(120)
    ]
    rows += [(120, rows[0][1]), (121, None), (122, "")]
    result = JaccardJoin(1, 0.8).run(
        corpora.create_documents_df(spark, rows), all_links=True
    )
    shingle_sets = {
        row["set_id"]: shingles(rows[row["doc_id"]][1], 1)
        for row in collect_rows(result.members)
    }
    expected_links = [
        (a, b, len(left & right) / len(left | right))
        for (a, left), (b, right) in combinations(sorted(shingle_sets.items()), 2)
        if left and 5 * len(left & right) >= 4 * len(left | right)
    ]
    assert len(expected_links) > 2 * len(shingle_sets) and all(
        similarity < 1 for *_, similarity in expected_links
    )
    assert sorted(result.links.collect()) == expected_links
    expected_members = brute_force_components(rows, 1, Fraction(4, 5))
    assert_same_rows(result.members.select(*expected_members[0]), expected_members)


def test_large_near_duplicate_group_verifies_few_pairs_per_document(spark, monkeypatch):
    rng = random.Random(2)
    candidate_counts = []
    verify = JaccardJoin._verify
    base_text = corpora.generate_prose(rng, 300)
    rows = list(
        enumerate(
            [corpora.apply_random_edits(rng, base_text, 2) for _ in range(600)]
            + [base_text] * 400
        )
    )

    def verify_spy(join, pairs_df, *args):
        candidate_counts.append(pairs_df.count())
        return verify(join, pairs_df, *args)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    members_df = JaccardJoin().run(corpora.create_documents_df(spark, rows)).members
    assert members_df.select("component_id", "component_size").distinct().collect() == [
        (0, 1000)
    ]
    assert sum(candidate_counts) < 3 * 600


def test_additional_orderings_prune_candidates_before_verification(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    with_ends = jaccard._with_ends
    vocabulary = [f"w{i}" for i in range(60)]
    rows = [(doc_id, " ".join(rng.sample(vocabulary, 10))) for doc_id in range(200)]

    def with_ends_spy(pairs_df, nodes_df):
        pair_counts.append(pairs_df.count())
        return with_ends(pairs_df, nodes_df)

    monkeypatch.setattr(jaccard, "_with_ends", with_ends_spy)
    JaccardJoin(words=1).run(corpora.create_documents_df(spark, rows))
    n_candidates = sum(pair_counts[::2])
    n_compared = sum(pair_counts[1::2])
    assert n_compared < n_candidates / 2


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = corpora.generate_edge_case_rows()
    docs_df = corpora.create_documents_df(spark, rows)
    deduplicated_df = JaccardJoin().keep_one_per_group(docs_df)
    groups = brute_force_components(rows, 5, Fraction(4, 5))
    representatives = {
        row
        for row, group in zip(rows, groups)
        if group["doc_id"] == group["component_id"]
    }
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row["doc_id"], row["text"]) for row in collect_rows(deduplicated_df)
    ) == Counter(representatives)
