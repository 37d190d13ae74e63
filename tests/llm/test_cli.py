import pytest
from pyspark.errors import AnalysisException

from ledgerline.llm.cli import main
from tests.llm.corpus import collect_by_doc_id, write_corpus


def test_writes_report_and_fails_if_output_exists(spark, tmp_path):
    # The password is a dummy test value.
    data_dir = write_corpus(tmp_path, ["password = notreal", "Nothing to hide", None])
    arguments = ["secret_findings", data_dir, str(tmp_path / "report")]
    main(arguments, spark)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(arguments, spark)
    assert collect_by_doc_id(spark.read.parquet(arguments[-1]), "n_assign") == [1, 0, 0]


def test_rejects_unknown_report(capsys):
    with pytest.raises(SystemExit):
        main(["no_such_report", "in", "out"])
    assert "simhash_groups" in capsys.readouterr().err
