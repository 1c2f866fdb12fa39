from saleslake import __main__ as command_line
from saleslake.operators import ordered
from saleslake.session import fresh_dir
from saleslake.sources import fs


def test_only_own_copies_are_removed(spark, monkeypatch):
    monkeypatch.setattr(ordered, "_copies", [])  # those of other tests stay
    output = fresh_dir(spark, "output")
    copy = ordered.materialise(spark.range(5), "copy")
    copy.write.parquet(output)
    folder, = ordered._copies
    ordered.remove_working_copies(spark)
    assert not fs.exists(spark, folder)
    assert spark.read.parquet(output).count() == 5


def test_command_line_run_leaves_its_result_alone(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(ordered, "_copies", [])
    monkeypatch.setattr(type(spark), "stop", lambda session: None)  # the other tests share the session
    out = str(tmp_path / "out")
    command_line.main(["daily_running_revenue", sf001, out])
    assert ordered._copies == []
    assert spark.read.parquet(out).count() > 0
