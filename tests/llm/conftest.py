import pytest

from tests.conftest import folder_from_environment


@pytest.fixture(scope="session")
def tokenizer_dir():
    return folder_from_environment("TOKENIZER_DIR")
