"""Tests for the Jaccard similarity join and connected components against brute-force results."""

import collections
import itertools
import random
import re
import string

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from ratelab.llm import components, jaccard, queries, queries_sql, shingles
from tests.llm import corpus

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingle_set(text, n):
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(TO_LOWER))
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def make_near_duplicates():
    """Generate clusters and chains of edited texts with similarities around the threshold."""
    rng, texts = random.Random(3), []
    for seed, n_words in enumerate([12, 40, 90, 300]):
        base = chain = corpus.generate_words(seed, n_words)
        for step in range(25):
            edited = list(chain if step % 2 else base)
            for _ in range(rng.randint(0, 1 + n_words // 40)):
                pos = rng.randrange(len(edited))
                edited[pos : pos + rng.randint(0, 2)] = rng.choices(
                    ["p", "q"], k=rng.randint(0, 2)
                )
            chain = edited if step % 2 else chain
            texts.append(" ".join(edited))
    rng.shuffle(texts)
    return list(enumerate([*texts, "ONE", "one two", "one\ttwo ", "É", "é"], 100))


ROWS = [*corpus.EDGE_CASE_ROWS, *make_near_duplicates()]


@pytest.fixture(scope="module")
def join(spark):
    return jaccard.JaccardJoin(corpus.documents(spark, ROWS), n_words=3, percent=80)


@pytest.fixture(scope="module")
def links():
    shingle_sets = [shingle_set(text, 3) for _, text in ROWS]
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in itertools.combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= 80 * len(x | y)
    }


@pytest.fixture(scope="module")
def component_ids(links):
    labels = [doc_id for doc_id, _ in ROWS]
    for a, b in itertools.chain.from_iterable([links] * len(ROWS)):
        labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("n", [1, 3, 5])
def test_shingle_hashes_map_one_to_one_to_shingles(n):
    texts = [text or "" for _, text in ROWS]
    texts += ["x" * 31 + "a", "x" * 31 + "b", "x" * 40 + "a", "a\x00", "a"]
    hashes, offsets = shingles.hash_shingles(pa.array(texts), n)
    expected = [shingle_set(text, n) for text in texts]
    assert [end - start for start, end in itertools.pairwise(offsets)] == list(
        map(len, expected)
    )
    assert len(set(hashes.tolist())) == len(set().union(*expected))


def test_multi_hop_count_routing_matches_direct_routing(spark, monkeypatch):
    def collect_ordered_sets():
        return sorted(
            shingles.build_ordered_sets(
                corpus.documents(spark, ROWS), 3, 80, 0
            ).collect()
        )

    direct_rows = collect_ordered_sets()
    monkeypatch.setattr(shingles, "MAX_FAN_OUT", 2)
    assert len(shingles.plan_route(8)[1]) == 3
    assert collect_ordered_sets() == direct_rows and any(
        row.shared for row in direct_rows
    )


def test_fan_out_is_bounded_for_large_group_counts():
    n_groups, (first_hop, _) = shingles.plan_route(13_000_000)
    assert 13_000_000 <= n_groups < 13_100_000
    codes = np.arange(0, n_groups, 50, dtype=np.uint64) << np.uint64(32)
    assert (
        len(first_hop.messages(7, codes, np.ones(len(codes)))) <= shingles.MAX_FAN_OUT
    )


def test_finds_each_similar_pair_of_distinct_texts_once(join, links, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_POSTINGS", 4)
    monkeypatch.setattr(jaccard, "LANE_PAIRS", 3)
    first_id = {text: doc_id for doc_id, text in reversed(ROWS)}
    expected = {
        (*sorted((first_id[ROWS[a][1]], first_id[ROWS[b][1]])), similarity)
        for (a, b), similarity in links.items()
        if ROWS[a][1] != ROWS[b][1]
    }
    assert len(expected) > 100
    assert corpus.sort_rows(join.pairs().collect()) == sorted(expected)


def test_exact_duplicates_map_to_first_doc_id(join):
    first_id = {text: doc_id for doc_id, text in reversed(ROWS)}
    expected = [
        (doc_id, first_id[text] if shingle_set(text, 3) else doc_id)
        for doc_id, text in ROWS
    ]
    assert any(doc_id != text_id for doc_id, text_id in expected)
    assert corpus.sort_rows(join.copies().collect()) == corpus.sort_rows(expected)


def test_link_counts_match_brute_force(join, links):
    n_links = collections.Counter(itertools.chain.from_iterable(links))
    expected = [(doc_id, n_links[i]) for i, (doc_id, _) in enumerate(ROWS)]
    assert corpus.sort_rows(join.link_counts().collect()) == corpus.sort_rows(expected)


def test_components_match_brute_force(join, component_ids):
    expected = [
        (doc_id, len(shingle_set(text, 3)), label)
        for (doc_id, text), label in zip(ROWS, component_ids, strict=True)
    ]
    assert corpus.sort_rows(join.classes().collect()) == corpus.sort_rows(expected)


def test_deduplication_keeps_first_document_per_component(join, component_ids):
    deduped_df = join.deduplicated()
    assert deduped_df.columns == ["doc_id", "text", *corpus.CONFLICTING_COLUMNS]
    expected = {
        row for row, label in zip(ROWS, component_ids, strict=True) if row[0] == label
    }
    assert corpus.sort_rows(
        deduped_df.select("doc_id", "text").collect()
    ) == corpus.sort_rows(expected)


def test_components_match_reference_sql_on_sample_documents(spark, small_data):
    with duckdb.connect() as conn:
        conn.register(
            "documents", queries.read(spark, small_data, "documents").toArrow()
        )
        expected = conn.sql(queries_sql.JACCARD_COMPONENTS).fetchall()
    actual = queries.jaccard_components(spark, small_data).collect()
    assert corpus.sort_rows(actual) == sorted(expected)


def test_randomly_ordered_chain_forms_one_component(spark):
    nodes = random.Random(0).sample(range(24), 24)
    edges_df = spark.createDataFrame(
        [*itertools.pairwise(nodes), (50, 50), (61, 60)], "a long, b long"
    )
    expected = [*((node, 0) for node in range(1, 24)), (61, 60)]
    assert (
        corpus.sort_rows(components.find_connected_components(edges_df).collect())
        == expected
    )


def test_empty_input_returns_no_components(no_documents):
    empty_join = jaccard.JaccardJoin(no_documents)
    assert empty_join.classes().collect() == []
    assert empty_join.copies().collect() == empty_join.link_counts().collect() == []
