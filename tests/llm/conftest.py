import pytest

from tests.llm.corpus import benchmark_items, documents, write_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def odd_texts(spark, tmp_path_factory):
    """Create a folder of small text tables filled with duplicates and edge-case rows."""
    path = tmp_path_factory.mktemp("texts")
    return write_tables(spark, path, documents=documents(), benchmark=benchmark_items())


@pytest.fixture(params=["typical", "odd"])
def text_folder(request):
    """Parametrize a test over the typical and edge-case text folders."""
    if request.param == "typical":
        return data_folder("sf0.001")
    return request.getfixturevalue("odd_texts")
