"""Compare the text search joins with a brute-force search of every name in every text, using randomly generated texts."""

import random
import re

from ledgerline.operators import text_search
from ledgerline.operators.text_search import find_contained_names, find_mentioned_names
from tests.tables import to_multiset

ALPHABET = "aab_é𝒳1 .]^\\-\n&"


def test_contained_names_in_long_texts_with_any_characters(spark):
    rng = random.Random(0)
    texts = [
        (scope, "".join(rng.choices(ALPHABET[: 3 + 4 * scope], k=700)))
        for scope in (0, 1, 2, 3, 3)
    ] + [(4, "")]
    names = {(4, ""), (4, "a"), (5, ""), (3, "")}
    for scope, text in texts[:5]:
        for _ in range(150):
            start = rng.randrange(700)
            name = text[start : start + rng.choice((1, 3, 9, 70))]
            names |= {(scope, name), (scope, name[::-1])}
    result_df = find_contained_names(
        spark.createDataFrame(sorted(names), "scope int, name string"),
        spark.createDataFrame(
            [(*row, key) for key, row in enumerate(texts)],
            "scope int, text string, origin int",
        ),
        ["scope"],
    )
    expected = {}
    for origin, (scope, text) in enumerate(texts):
        expected = {
            (s, name): origin for s, name in names if s == scope and name in text
        } | expected
    assert to_multiset(result_df) == to_multiset(
        (*key, origin) for key, origin in expected.items()
    )


def test_names_with_punctuation_add_no_candidates(spark, monkeypatch):
    words = [f"pk_table{number}_{'x' * (number % 9)}" for number in range(300)]
    phrases = ["pk table 7", "ck_a.b", "[df_c] default (0)", "never here"]
    lines = [
        f"create table dbo.t (id int not null, constraint [{name}] primary key)"
        for name in words + phrases[:3]
    ]
    texts_df = spark.createDataFrame(
        [(0, *row) for row in enumerate(lines)], "scope int, origin int, text string"
    )
    original_fn = text_search.word_candidates
    candidate_dfs = []
    monkeypatch.setattr(
        text_search,
        "word_candidates",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[-1],
    )
    monkeypatch.setattr(text_search, "_NAMES_PER_TASK", 2)
    monkeypatch.setattr(text_search, "_TEXT_BYTES_PER_TASK", 5000)
    names_df = spark.createDataFrame(
        [(0, name) for name in words + phrases], "scope int, name string"
    )
    result_df = find_contained_names(names_df, texts_df, ["scope"])
    assert to_multiset(result_df) == to_multiset(
        (0, name, key) for key, name in enumerate(words + phrases[:3])
    )
    assert sum(df.count() for df in candidate_dfs) < sum(map(len, lines)) / 2


def test_mentioned_names_end_at_a_word_boundary_and_may_overlap(spark):
    rng = random.Random(0)
    text = "".join(rng.choices([*ALPHABET, "[$(", "[$("], k=1500))
    starts = [match.start() for match in re.finditer(r"\[\$\(", text)]
    names = {text[start : start + rng.randint(3, 14)] for start in starts} | {
        text[starts[-1] :]
    }
    result_df = find_mentioned_names(
        spark.createDataFrame([(name,) for name in names], "name string"),
        spark.createDataFrame([(text,), (None,)], "text string"),
        opening="[$(",
    )
    assert to_multiset(result_df) == to_multiset(
        (name,) for name in names if re.search(rf"{re.escape(name)}(?!\w)", text)
    )


def test_many_name_partitions_do_not_replicate_text(spark, monkeypatch, writes):
    rng = random.Random(0)
    names = [
        f"ck [t{number}].{rng.choice(['id', 'é𝒳', 'paid at'])}"
        for number in range(4000)
    ] + ["a.b", "(", "?"]
    texts = [
        "".join(
            f"alter table t add constraint {name} check (a.b > 0);\n"
            for name in rng.sample(names[:-3], 8)
        )
        for _ in range(150)
    ]
    monkeypatch.setattr(text_search, "_NAMES_PER_TASK", 100)
    rows = [(0, *row) for row in enumerate([*texts, "", None])] + [
        (1, 500, "x y"),
        (2, 501, "? no names here"),
    ]
    result_df = find_contained_names(
        spark.createDataFrame(
            [*[(0, name) for name in names], (1, "x y"), (1, "a.b")],
            "scope int, name string",
        ),
        spark.createDataFrame(rows, "scope int, origin int, text string"),
        ["scope"],
    )
    origins_by_name = {
        name: [origin for origin, text in enumerate(texts) if name in text]
        for name in names
    }
    assert to_multiset(result_df) == to_multiset(
        [
            *[
                (0, name, origins[0])
                for name, origins in origins_by_name.items()
                if origins
            ],
            (1, "x y", 500),
        ]
    )
    routing_stats = (
        spark.read.parquet(writes[-1][1])
        .selectExpr("sum(length(text))", "count(DISTINCT route)")
        .first()
    )
    assert routing_stats[0] < sum(map(len, texts)) / 2 and routing_stats[1] == 41


def test_routing_is_exact_for_names_of_any_length(spark, monkeypatch):
    monkeypatch.setattr(text_search, "_NAMES_PER_TASK", 20)
    test_contained_names_in_long_texts_with_any_characters(spark)
