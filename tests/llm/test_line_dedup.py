import os
import random

import corpus_pipeline
from sensorframe.llm import suffix_array
from sensorframe.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import TEXTS_SCHEMA, generate_text, table


def common_prefix_length(left, right):
    return len(os.path.commonprefix([left, right]))


def reference_dedup(texts, min_lines, min_chars):
    seen_suffixes, results = [], {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            length = max(
                (
                    common_prefix_length(lines[start:], suffix)
                    for suffix in seen_suffixes
                ),
                default=0,
            )
            if (
                length >= min_lines
                and sum(len(line.strip()) for line in lines[start : start + length])
                >= min_chars
            ):
                removed_indices.update(range(start, start + length))
            seen_suffixes.append(lines[start:])
        results[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return results


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(3)
    rows = [
        (seq, rng.choices([5, 0, 7], [20, 1, 1], k=rng.randint(1, 35)))
        for seq in range(30)
    ]
    rows += [(30, rows[0][1]), (31, [5] * 150)]
    sequences = table(spark, rows, "seq bigint, symbols array<bigint>")
    suffixes = sorted(
        (symbols[offset:] + [-99 - seq], seq, offset)
        for seq, symbols in rows
        for offset in range(len(symbols))
    )
    suffix_array_df = suffix_array.build_suffix_array(sequences, len(suffixes))
    actual = (
        suffix_array.with_lcp(suffix_array_df, sequences)
        .select("rank", "seq", "offset", "lcp")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (
            rank,
            seq,
            offset,
            common_prefix_length(symbols, suffixes[rank - 1][0]) if rank else 0,
        )
        for rank, (symbols, seq, offset) in enumerate(suffixes)
    ]


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(4)
    common_lines = [
        "",
        " ",
        "ok",
        "é€😀",
        "a frequent line of boilerplate",
        "another line",
    ]
    texts = {
        doc_id: "\n".join(
            rng.choices(
                [*common_lines, generate_text(doc_id, 5)],
                [6, 1, 3, 1, 3, 1, 1],
                k=rng.randint(1, 14),
            )
        )
        for doc_id in range(-20, 80)
    }
    texts |= {100 + n: texts[7] for n in range(50)}
    actual = remove_repeated_lines(
        table(spark, texts.items()), min_lines=3, min_chars=12
    ).collect()
    assert {row.doc_id: row.text for row in actual} == reference_dedup(texts, 3, 12)


def test_keeps_only_first_occurrence_of_short_line(spark):
    texts = {n: f"title {n}\n\nbody {n}\nShare\nend {n}" for n in range(40)} | {
        40: "x\nmiddle\nx",
        41: "Share",
    }
    expected = {n: f"title {n}\n\nbody {n}\nend {n}" for n in range(1, 40)} | {
        0: texts[0],
        40: "x\nmiddle",
    }
    docs = table(spark, texts.items())
    assert {
        row.doc_id: row.text for row in remove_repeated_lines(docs).collect()
    } == expected | {41: ""}
    assert (
        dict(corpus_pipeline.remove_repeated_lines(spark, docs, "").collect())
        == expected
    )


def test_removes_maximal_runs_and_handles_edge_cases(spark):
    passage = generate_text(1, 60)
    long_text = "\n".join(f"line {i} of a long text" for i in range(30_000))
    rows = [
        (1, f"one\n{passage}\nok\ntwo"),
        (1, f"one\n{passage}\nok\ntwo"),
        (2, f"three\n{passage}\nok\nfour\nok"),
        (None, passage),
        (3, None),
        (4, ""),
        (5, ""),
        (6, long_text),
        (7, long_text),
    ]
    docs = table(
        spark,
        [(*row, "e", "r", "old") for row in rows],
        f"{TEXTS_SCHEMA}, edit string, runs string, removed_runs string",
    )
    actual = sorted(
        remove_repeated_lines(docs).collect(), key=lambda row: row.doc_id or 2.5
    )
    assert [row.text for row in actual] == [
        rows[0][1],
        rows[0][1],
        "three\nfour",
        passage,
        None,
        "",
        "",
        long_text,
        "",
    ]
    assert {
        row.doc_id: [*map(tuple, row.removed_runs)]
        for row in actual
        if row.n_removed_lines
    } == {
        2: [(1, 3), (4, 5)],
        7: [(0, 30_000)],
    }
    assert {(row.edit, row.runs) for row in actual} == {("e", "r")}
