from tests.rows import assert_rows
from tidemark.llm.__main__ import main
from tidemark.llm.queries import quality_rule_verdicts


def test_writes_full_query_result(spark, small_dir, tmp_path):
    main(["quality_rule_verdicts", small_dir, str(tmp_path / "verdicts")])
    expected = quality_rule_verdicts(spark, small_dir).collect()
    assert_rows(spark.read.parquet(str(tmp_path / "verdicts")), map(tuple, expected))
