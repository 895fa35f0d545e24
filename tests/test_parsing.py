"""Sample, model and denylist text formats: validation, parsing and round trips."""

import pytest

from clickwise.sources.denylist import read_denylist
from clickwise.sources.model_text import model_with_source, read_model, write_model
from clickwise.sources.sample_text import lines_from_folder, read_samples, sample_line, write_sample_lines

LINES_SCHEMA = "path string, line_no bigint, line string"

# Made-up sample lines, valid and invalid.
GOOD = ["1", "1 ", "0 7:1.0E-4", "1 5:1 5:2 -3:0.5  ", "0 9223372036854775807:1e3", "1 +5:-.5"]
BAD = ["", " 1 5:1", "1  5:1", "1 7", "1.0 7:1", "-1 7:1", "2 7:1", "1 7:x", "1 99999999999999999999:1", "1 7:1e999", "1\t7:1"]


def test_valid_and_invalid_lines(spark):
    rows = [("f", i, line) for i, line in enumerate(GOOD + BAD)]
    samples, rejects = read_samples(spark.createDataFrame(rows, LINES_SCHEMA))
    good = {r.line_no for r in samples.collect()}
    bad = {r.line_no for r in rejects.collect()}
    assert good == set(range(len(GOOD)))
    assert bad == set(range(len(GOOD), len(GOOD) + len(BAD)))
    parsed = {r.line_no: (r.label, [(f.id, f.value) for f in r.features]) for r in samples.collect()}
    assert parsed[0] == (1, []) and parsed[1] == (1, [])
    assert parsed[2] == (0, [(7, 1e-4)])
    assert parsed[3] == (1, [(5, 1.0), (5, 2.0), (-3, 0.5)])
    assert parsed[4] == (0, [(9223372036854775807, 1000.0)])
    assert parsed[5] == (1, [(5, -0.5)])


def test_sample_lines_round_trip(spark, tmp_path):
    rows = [("f", i, line) for i, line in enumerate(["1 1:0.1 2:1e-07 3:123456789.125", "0", "1 -4:-0.0 4:3"])]
    samples, _ = read_samples(spark.createDataFrame(rows, LINES_SCHEMA))
    written = samples.select("path", "line_no", sample_line("label", "features").alias("line"))
    again, rejects = read_samples(written)
    assert rejects.count() == 0
    a = sorted((r.line_no, r.label, [(f.id, f.value) for f in r.features]) for r in samples.collect())
    b = sorted((r.line_no, r.label, [(f.id, f.value) for f in r.features]) for r in again.collect())
    assert a == b
    out = str(tmp_path / "samples")
    write_sample_lines(written, out)
    assert sorted(r.line for r in lines_from_folder(spark, out).collect()) == sorted(r.line for r in written.collect())


def test_lines_from_folder_numbers_lines(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a").write_text("".join(f"a{i}\n" for i in range(1, 501)))
    (folder / "b").write_text("b1\nb2\n")
    (folder / "empty").write_text("")
    (folder / "_SUCCESS").write_text("")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = lines_from_folder(spark, str(folder))
        assert lines.rdd.getNumPartitions() > 2
        got = {(r.path.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == 502
    assert all(got[("a", i)] == f"a{i}" for i in range(1, 501))
    assert got[("b", 2)] == "b2"


def test_model_last_line_wins_and_sources(spark):
    rows = [
        ("m/part-00001", 1, "5 0.5 -1.0 2.0"),
        ("m/part-00000", 1, "5 0.1 -0.1 0.2 "),
        ("m/part-00001", 2, "  6 0.0 1.0E-4 3"),
        ("m/part-00001", 3, "5 0.7 -1.7 2.7"),
    ]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    got = {r.feature_id: (r.w, r.z, r.n) for r in read_model(lines).collect()}
    assert got == {5: (0.7, -1.7, 2.7), 6: (0.0, 1e-4, 3.0)}
    src = {r.feature_id: (r.source_path, r.source_line_no, r.copies) for r in model_with_source(lines).collect()}
    assert src[5] == ("m/part-00001", 3, 3)


def test_model_bad_line_fails(spark):
    lines = spark.createDataFrame([("m", 1, "5 0.5 -1.0")], LINES_SCHEMA)
    with pytest.raises(Exception):
        read_model(lines).collect()


def test_model_round_trip(spark, tmp_path):
    rows = [("m", i, f"{i * 4294967296 - 3} {0.1 * i} {-1e-7 * i} {i / 3}") for i in range(1, 50)]
    model = read_model(spark.createDataFrame(rows, LINES_SCHEMA))
    out = str(tmp_path / "model")
    write_model(model, out, num_files=3)
    back = read_model(lines_from_folder(spark, out))
    assert sorted(model.collect()) == sorted(back.collect())
    with pytest.raises(Exception):
        write_model(model, out, num_files=3)


def test_denylist(spark):
    slots = read_denylist(spark.createDataFrame([("6",), (" 13 ",), ("6",), ("-1",)], "line string"))
    assert sorted(r.slot for r in slots.collect()) == [-1, 6, 13]
    with pytest.raises(Exception):
        read_denylist(spark.createDataFrame([("x",)], "line string")).collect()


def test_stored_samples_equal_parsed(spark, tmp_path):
    from clickwise.sources.sample_text import store_samples

    rows = [("f", i, line) for i, line in enumerate(GOOD + BAD)]
    lines = spark.createDataFrame(rows, LINES_SCHEMA)
    samples, rejects = read_samples(lines)
    stored, stored_rejects = store_samples(lines, str(tmp_path / "parsed"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, samples.collect()))
    assert sorted(map(tuple, stored_rejects.collect())) == sorted(map(tuple, rejects.collect()))


def test_folder_reads_only_its_own_files(spark, tmp_path):
    folder = tmp_path / "in"
    (folder / "sub").mkdir(parents=True)
    (folder / "a").write_text("1 1:1\n0 2:1\n")
    (folder / "c").write_text("1\n")
    (folder / "empty").write_text("")
    (folder / "_SUCCESS").write_text("")
    (folder / "sub" / "f").write_text("1 9:9\n")
    got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.line) for r in lines_from_folder(spark, str(folder)).collect())
    assert got == [("a", 1, "1 1:1"), ("a", 2, "0 2:1"), ("c", 1, "1")]
