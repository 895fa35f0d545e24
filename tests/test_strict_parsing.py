"""Long lines, odd endings, JSON that is no single list, and long denylists. All texts are made up."""

from pyspark.sql import functions as F

from clickwise.functions.features import parse_named_features
from clickwise.operators import samples as sample_operators
from clickwise.operators.samples import drop_slots
from clickwise.sources.sample_text import read_samples


def test_a_line_of_many_features_is_parsed(spark):
    line = "1" + "".join(f" {i}:1.5" for i in range(50_000))
    samples, rejects = read_samples(spark.createDataFrame([("f", 1, line)], "path string, line_no long, line string"))
    assert samples.select(F.size("features")).collect()[0][0] == 50_000
    assert rejects.count() == 0


def test_line_ends_are_not_trailing_spaces(spark):
    lines = [("f", 1, "1 2:3  "), ("f", 2, "1 2:3\r"), ("f", 3, "1 2:3\n"), ("f", 4, "0")]
    samples, rejects = read_samples(spark.createDataFrame(lines, "path string, line_no long, line string"))
    assert sorted(r.line_no for r in samples.collect()) == [1, 4]
    assert sorted(r.line_no for r in rejects.collect()) == [2, 3]


def test_only_one_whole_list_of_numbers_is_valid(spark):
    def feature(i, v):
        return f'{{"key":"K","id":{i},"value":{v}}}'

    good = [f"[{feature(1, 2)}]", "[]", f'[{feature(chr(34) + "7" + chr(34), "1.0E-4")}]', f"[{feature('12.0', '-0.5')}]"]
    bad = [
        feature(1, 2), f"[{feature(1, 2)}] junk", f"[{feature(1, 2)}", f"[{feature(1, 2)}],[]", "", "null",
        f'[{feature(1, chr(34) + "NaN" + chr(34))}]', f'[{feature(1, chr(34) + "Infinity" + chr(34))}]',
        f'[{feature(1, chr(34) + "2d" + chr(34))}]', f'[{feature(chr(34) + "1.0000001" + chr(34), 1)}]', f"[{feature(1, '1e999')}]",
        f"[{feature(1, 2)}]".replace('"', "'"), "[{'key':\"K\",\"id\":1,\"value\":2}]", '[{key:"K","id":1,"value":2}]',
    ]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)] + [(99, None)], "i int, t string")
    parsed = {r.i: r.p for r in rows.select("i", parse_named_features("t").alias("p")).collect()}
    assert [i for i, p in sorted(parsed.items()) if p is not None] == list(range(len(good)))
    assert (parsed[2][0].id, parsed[2][0].value) == (7, 1e-4)


def test_a_long_denylist_gives_the_same_samples(spark, monkeypatch):
    rows = [(1, [(1 << 32, 1.0), (2 << 32, 2.0), (1 << 32, 3.0), (3 << 32, 4.0)]), (2, []), (3, [(2 << 32, 1.0)]), (4, None)]
    samples = spark.createDataFrame(rows, "k int, features array<struct<id: bigint, value: double>>")
    inlined = drop_slots(samples, [2, 3]).collect()
    monkeypatch.setattr(sample_operators, "MAX_DENIED_SLOTS", 1)
    assert sorted(drop_slots(samples, [2, 3]).collect(), key=lambda r: r.k) == sorted(inlined, key=lambda r: r.k)
