"""Compare fuzzy line deduplication with a brute-force all-pairs reference."""

import re
from collections import Counter, defaultdict

from tests.llm.corpus import (
    TextGenerator,
    reference_components,
    documents,
    preserves_conflicting_columns,
    records,
)
from tests.support import bag, get_final_plan, tuples
from wharfline.llm import line_dedup
from wharfline.session import changed_settings

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def test_keeps_first_line_of_each_connected_component(spark):
    generator = TextGenerator(1)
    base_line = generator.text(60)
    long_line = generator.text(20_000)
    variants = [
        generator.edited(base_line, generator.choice([0, 1, 1, 5, 6]))
        for _ in range(80)
    ]
    two_hop_variants = [generator.edited(line, 1) for line in variants[:40]]
    edit_chain = [generator.text(50)]
    for _ in range(30):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    emoji_line = "".join(chr(0x1F600 + generator.randrange(60)) for _ in range(200))
    lines = [
        base_line,
        *variants,
        *two_hop_variants,
        *edit_chain,
        long_line,
        generator.edited(long_line, 200),
        emoji_line,
        emoji_line[3:],
    ]
    lines += [
        "ab" * 3000,
        "ab" * 50,
        "ok",
        "ok",
        "no",
        *(generator.text(4) for _ in range(30)),
    ]
    generator.shuffle(lines)
    line_ranges = [
        range(start, min(start + 7, len(lines))) for start in range(0, len(lines), 7)
    ]
    docs = documents(
        spark,
        enumerate(
            "\n".join(lines[i] for i in line_range) for line_range in line_ranges
        ),
    )

    result = line_dedup.dedup_lines(docs).select(*RESULT_COLUMNS)

    roots = reference_components(list(map(shingles, lines)), percent=80)
    expected = [
        [lines[i] for i in line_range if roots[i] == i] for line_range in line_ranges
    ]
    assert sorted(tuples(result)) == [
        (
            doc_id,
            "\n".join(expected[doc_id]),
            len(line_range),
            len(line_range) - len(expected[doc_id]),
        )
        for doc_id, line_range in enumerate(line_ranges)
    ]


def test_handles_blank_lines_nulls_and_duplicate_rows(spark):
    rows = [(2, "menu\n\nbody\n \t\nbody"), (3, "  menu \n"), (4, None), (5, "")]
    rows += [
        (6, "twice"),
        (6, "twice"),
        (6, "other"),
        (None, "unnamed"),
        (7, "unnamed\nnew"),
    ]

    result = line_dedup.dedup_lines(documents(spark, rows))

    assert bag(result.select(*RESULT_COLUMNS)) == Counter(
        [
            (2, "menu\n\nbody\n \t", 3, 1),
            (3, "", 1, 1),
            (4, None, 0, 0),
            (5, "", 0, 0),
            (6, "twice", 1, 0),
            (6, "other", 1, 0),
            (None, "unnamed", 1, 0),
            (7, "new", 2, 1),
        ]
    )
    assert preserves_conflicting_columns(records(result))


def test_drops_only_documents_with_all_lines_removed(spark):
    docs = documents(
        spark, [(1, "a\nb"), (2, "b\n\na"), (3, None), (4, "\n"), (5, "a\nc")]
    )

    result = line_dedup.drop_repeated_lines(docs)

    assert result.columns == docs.columns
    assert dict(tuples(result.select("doc_id", "text"))) == {
        1: "a\nb",
        3: None,
        4: "\n",
        5: "c",
    }


def test_signatures_use_one_aggregation_and_short_lines_do_not_collide(spark):
    docs = documents(spark, enumerate(["ok", "no", "yes", TextGenerator(2).text(200)]))

    bands_df = line_dedup._assign_lsh_buckets(
        line_dedup._distinct_lines(docs), line_dedup._LineSimilarity(0.8, 8)
    )

    plan = get_final_plan(bands_df)
    assert (plan.count("HashAggregate"), plan.count("Exchange hashpartitioning")) == (
        2,
        1,
    )
    bucket_sets = [set(bands) - {None} for (bands,) in tuples(bands_df.select("bands"))]
    assert sorted(map(len, bucket_sets)) == [4, 4, 4, 12]
    assert len(set().union(*bucket_sets)) == 24


def test_signature_codegen_stays_below_jit_method_size_limit(spark, capsys):
    lines_df = line_dedup._distinct_lines(documents(spark, [(1, "one line")]))

    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        line_dedup._assign_lsh_buckets(
            lines_df, line_dedup._LineSimilarity(0.8, 8)
        ).explain("codegen")

    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_signature_holds_minimum_shingle_hash_per_bin(spark):
    text = TextGenerator(3).text(300).replace(" ", "\u00e9")
    docs = documents(
        spark, [(length, text[:length]) for length in (*range(6, 18), 100, 900)]
    )
    lines_df = line_dedup._distinct_lines(docs)
    similarity = line_dedup._LineSimilarity(0.8, 8)

    signatures_df = line_dedup._compute_signatures(lines_df, similarity).select(
        "doc_number", *line_dedup._CELL_COLUMNS
    )

    expected = defaultdict(lambda: [None] * 48)
    hashes = tuples(
        similarity.starts(lines_df).select("doc_number", similarity.shingle())
    )
    for shingle_hash, doc_number in sorted(
        ((h % 2**64 >> 1, doc_number) for doc_number, h in hashes), reverse=True
    ):
        expected[doc_number][shingle_hash % 12 * 4 + (shingle_hash >> 61)] = (
            shingle_hash % 2**61 >> 4
        )
    assert {doc_number: bins for doc_number, *bins in tuples(signatures_df)} == expected


def test_handles_empty_input(spark):
    assert line_dedup.dedup_lines(documents(spark, [])).isEmpty()
