from firmlink.llm import runtime


def test_checkpoint_releases_freed_native_memory(spark, monkeypatch):
    reports = []
    original_release = runtime.release_freed_memory
    monkeypatch.setattr(
        runtime, "release_freed_memory", lambda s: reports.append(original_release(s))
    )
    assert runtime.checkpoint(spark.range(3)).count == 3
    (report,) = reports
    assert report.startswith("Trim native heap")
