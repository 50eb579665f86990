"""Tests that the fingerprint trie matches one built from full texts. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tests.llm.corpus import collect_row_counts, split_words
from waybill.llm import jobs, prefix_trie
from waybill.llm.fingerprints import SequenceHasher


def conversations(spark, rows):
    """Create a DataFrame from (conv_id, turn, role, text) rows.

    Adds extra columns whose names conflict with the operator's internal columns.
    """
    ddl = "conv_id bigint, turn int, role string, text string, position int, node int, depth int"
    return spark.createDataFrame([(*row, 1, 2, 3) for row in rows], ddl).coalesce(3)


def collect_trie(spark, rows, branches=(), **options):
    branches_df = spark.createDataFrame(
        list(branches), prefix_trie.BRANCH_DDL
    ).coalesce(1)
    return collect_row_counts(
        prefix_trie.prefix_trie(conversations(spark, rows), branches_df, **options)
    )


def digest(*ids):
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def brute_force_trie(rows, branches=()):
    stored_turns = defaultdict(list)
    sortable = [
        (c, n is not None, n or 0, r or "", t or "")
        for c, n, r, t in rows
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(sortable):
        stored_turns[conv_id].append((role, text))
    resolved_turns = dict(stored_turns)
    for conv_id, base_id, prefix_len in branches:
        if conv_id in stored_turns:
            resolved_turns[conv_id] = (
                stored_turns.get(base_id, [])[:prefix_len]
                + stored_turns[conv_id][prefix_len:]
            )

    members = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(resolved_turns.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    node_rows = []
    for node in sorted(members, key=len, reverse=True):
        conv_ids, child_stats = members[node], children[node]
        n_leaves = sum(n_leaves for n_leaves, _ in child_stats) or 1
        saved_tokens = sum(saved_tokens for _, saved_tokens in child_stats)
        if node:
            saved_tokens += (len(conv_ids) - 1) * len(split_words(node[-1][1]))
            children[node[:-1]].append((n_leaves, saved_tokens))
        parent = members[node[:-1]][0] if node else None
        terminal_digest = digest(
            *(c for c in conv_ids if len(resolved_turns[c]) == len(node))
        )
        node_rows.append(
            (
                conv_ids[0],
                len(node),
                parent,
                len(conv_ids),
                len(child_stats),
                n_leaves,
                saved_tokens,
                terminal_digest,
            )
        )
    return Counter(node_rows)


def generate_conversations(n_conversations, texts, seed=0):
    rng = random.Random(seed)
    ids = rng.sample(range(-(2**17), 2**18), n_conversations)
    rows = [
        (
            conv_id,
            turn * 3,
            rng.choice(["user", "user", "user", "bot"]),
            rng.choice(texts),
        )
        for conv_id in ids
        for turn in range(rng.randint(1, 5))
    ]
    rng.shuffle(rows)
    return rows, [
        (c, rng.choice([*ids[:4], 2**40]), rng.randrange(6)) for c in ids[::2]
    ]


def test_hash_product_is_associative_and_noncommutative_with_identity(spark):
    hasher = SequenceHasher(longest=1000, lanes=2)
    df = spark.range(1, 300).selectExpr(
        "array(id, id * 7, 5) a",
        "array(17L, 2147483646, id) b",
        "array(id, 3, id * id) c",
    )
    a = col("a")
    b = col("b")
    c = col("c")
    product = hasher.product
    df = df.select("*", product(a, b).alias("ab"), product(b, c).alias("bc"))
    properties = [
        product(col("ab"), c) == product(a, col("bc")),
        product(hasher.identity(), a) == a,
        product(a, hasher.identity()) == a,
        col("ab") != product(b, a),
    ]
    assert set(collect_row_counts(df, *properties)) == {(True,) * 4}


def test_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "user", "hi there"),
        (1, 1, "bot", "hello"),
        (2, 0, "user", "replaced"),
        (2, 1, "bot", "good day"),
        (9, 0, "user", "hi there"),
        (10, 0, "user", "hi there"),
        (30, 0, "user", "replaced by nothing"),
    ]
    assert collect_trie(spark, rows, [(2, 1, 1), (30, 20, 2)]) == Counter(
        [
            (1, 0, None, 5, 1, 2, 6, digest(30)),
            (1, 1, 1, 4, 2, 2, 6, digest(9, 10)),
            (1, 2, 1, 1, 0, 1, 0, digest(1)),
            (2, 2, 1, 1, 0, 1, 0, digest(2)),
        ]
    )


def test_matches_brute_force_on_edge_cases_and_skewed_data(scattered_spark):
    rows, branches = generate_conversations(150, ["a", "a b", "", None, " x\ty z\n"])
    long_text = "word " * 100_000
    rows += [(2**50, turn, "user", f"turn {turn % 7}") for turn in range(300)]
    rows += [(2**50 + 1, turn, "user", f"turn {turn % 7}") for turn in range(290)]
    rows += [
        (-(2**50), 0, "user", long_text + "a"),
        (1 - 2**50, 0, "user", long_text + "b"),
    ]
    rows += [
        (2**30, 1, "b", "tie"),
        (2**30, 1, "a", "tie"),
        *[(2**30, None, None, "twice")] * 2,
    ]
    rows += [
        (2**31, 0, "ab", "c"),
        (2**31 + 1, 0, "a", "bc"),
        (None, 0, "user", "nobody's"),
    ]
    branches += [
        (2**50 + 1, 2**50, 270),
        (2**30, None, 1),
        (2**45, 2**50, 2),
        branches[0],
    ]
    assert collect_trie(scattered_spark, rows, branches) == brute_force_trie(
        rows, branches
    )


def test_retries_with_longer_fingerprints_on_collision(spark, monkeypatch):
    check_results = []
    is_sound = prefix_trie._is_sound

    def spy_is_sound(*tables):
        check_results.append(is_sound(*tables))
        return check_results[-1]

    monkeypatch.setattr(prefix_trie, "_is_sound", spy_is_sound)
    rows, branches = generate_conversations(40, [f"text {n}" for n in range(30)])
    assert collect_trie(spark, rows, branches, lanes=1, prime=101) == brute_force_trie(
        rows, branches
    )
    assert not check_results[0] and check_results[-1]


def test_empty_input_produces_no_nodes(spark):
    assert not collect_trie(spark, [])


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    records = pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    rows = [(row["conv_id"], row["turn"], row["role"], row["text"]) for row in records]
    assert collect_row_counts(
        jobs.map_conversation_prefixes(spark, sample_dir)
    ) == brute_force_trie(rows)
