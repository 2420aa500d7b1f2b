from martflow.llm.__main__ import main


def test_writes_plan_result_to_output_directory(spark, corpus_tables, texts, tmp_path):
    output = str(tmp_path / "leaks")
    main(["benchmark_decontamination", "--data", corpus_tables, "--output", output])
    assert spark.read.parquet(output).count() == len(texts)
