from tests.llm.support import read_table_rows
from tillstream.llm.__main__ import main


def test_writes_query_result_to_output_path(command_line, sample_data, tmp_path):
    main(["page_texts", sample_data, str(tmp_path / "texts.parquet")])
    assert len(read_table_rows(str(tmp_path), "texts")) == len(
        read_table_rows(sample_data, "pages")
    )
