import pytest

from ledgerline.llm.staging import list_completed_stages, run_stages
from ledgerline.sources.store import Store
from tests.llm.corpus import collect_by_doc_id, write_corpus


class RecordingPipeline:
    """Test pipeline where each stage records its execution and drops rows whose text equals its name."""

    def __init__(self, spark, data_dir):
        self.spark = spark
        self.folder = data_dir
        self.ran = []
        write_corpus(data_dir, ["a", "b", "c", None])

    def store(self):
        return Store(self.spark, str(self.folder / "out"))

    def run(self, stage_names, stop_at=None):
        def make_stage(name):
            def stage(spark, docs_df, data_dir):
                if name == stop_at:
                    raise InterruptedError(name)
                self.ran.append(name)
                return docs_df.filter(~docs_df["text"].eqNullSafe(name))

            return name, stage

        return collect_by_doc_id(
            run_stages(
                list(map(make_stage, stage_names)), str(self.folder), self.store()
            ),
            "text",
        )


@pytest.fixture
def chain(spark, tmp_path):
    return RecordingPipeline(spark, tmp_path)


def test_interrupted_run_resumes_after_last_completed_stage(chain):
    with pytest.raises(InterruptedError):
        chain.run("ab", stop_at="b")
    assert chain.run("ab") == chain.run("ab") == ["c", None]
    assert chain.ran == ["a", "b"]
    assert list_completed_stages(chain.store()) == [
        {"stage": "a", "rows_in": 4, "rows_out": 3},
        {"stage": "b", "rows_in": 3, "rows_out": 2},
    ]


def test_changed_input_reruns_all_stages_even_after_interruption(chain):
    chain.run("ab")
    write_corpus(chain.folder, ["b", "new", "a"])
    with pytest.raises(InterruptedError):
        chain.run("ab", stop_at="b")
    assert chain.run("ab") == ["new"] and chain.ran == list("abab")


def test_inserted_stage_runs_and_invalidates_downstream_stages(chain):
    chain.run("ab")
    assert chain.run("acb") == [None] and chain.ran == list("abcb")


def test_rejects_duplicate_stage_names(chain):
    with pytest.raises(ValueError, match="distinct"):
        chain.run("aa")
