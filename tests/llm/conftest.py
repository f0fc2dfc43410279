import pytest
from tokenizers import Tokenizer

from wastetrail.llm import settings
from wastetrail.llm.tokens import vocabulary_path


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the reference tokenizer used to compute expected token IDs."""
    return Tokenizer.from_file(vocabulary_path(settings.TOKENIZER_FILE))
