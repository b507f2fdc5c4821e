import pytest


@pytest.fixture()
def docs(spark):
    """Builds a document table with extra columns from texts; ids count from 1 if not given."""
    def build(texts, ids=None):
        rows = [(i, t, None, "made up", 0) for i, t in zip(ids or range(1, len(texts) + 1), texts)]
        return spark.createDataFrame(
            rows, "doc_id bigint, text string, lang string, source string, n bigint")
    return build
