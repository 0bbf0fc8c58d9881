from slotlens.llm.__main__ import main


def test_runs_query_and_writes_output(spark, small_data, tmp_path, capsys):
    main(["document_languages", small_data, str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/current")
    assert (
        "lang_pred" in output_df.columns
        and f"{output_df.count()} rows" in capsys.readouterr().out
    )
