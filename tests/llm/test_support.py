"""What stays in a Python worker between tasks."""

from __future__ import annotations

from offerlake.llm.support import shipped, worker_state


def test_a_worker_keeps_one_state():
    built = []
    build = lambda name: lambda: built.append(name) or [name]
    first = worker_state("a", build("a"))
    assert worker_state("a", build("a")) is first and built == ["a"]
    assert worker_state("b", build("b")) == ["b"]
    assert worker_state("a", build("a")) is not first and built == ["a", "b", "a"]


def test_models_travel_with_their_class(spark):
    from offerlake.llm.quality import QualityModel

    load = shipped(spark, QualityModel(1, 2, 3, 0.5))
    assert load().cut == 0.5 and load().spread == 2
