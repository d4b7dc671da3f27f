"""Production settings shared by the named queries and the corpus pipeline."""

from dataclasses import replace

from patronscope.llm.bpe import ByteBpe
from patronscope.llm.mixing import MixtureConfig, Weights
from patronscope.llm.quality_rules import QualityRules
from patronscope.llm.vocabulary import tokenizer_path

N_SHARDS = 8
MIN_QUALITY_SCORE = 0.3

TRAINING_VOCABULARY = "byte_bpe_50k.tiktoken"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

_SOURCE_NUMBERS = {"web": range(10), "books": range(10, 15), "articles": range(15, 20)}

# The token budget equals the corpus size; smaller domains and languages are upsampled up to 2x.
FULL_MIXTURE = MixtureConfig(
    domain_of={
        f"src{n}": domain
        for domain, numbers in _SOURCE_NUMBERS.items()
        for n in numbers
    },
    domains=Weights({"web": 0.5, "books": 0.3, "articles": 0.2}, others=0.02),
    languages=Weights({"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, others=0.02),
    budget_share=1.0,
    max_epochs=2,
    seed=42,
)
# The same weights for a deduplicated corpus, in which no document should occur twice.
SINGLE_EPOCH_MIXTURE = replace(FULL_MIXTURE, budget_share=0.6, max_epochs=1)


def load_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the byte-level BPE tokeniser used to encode training text."""
    return ByteBpe.load(tokenizer_path(TRAINING_VOCABULARY, tokenizer_dir))


def quality_rules(tokenizer_dir: str | None = None) -> QualityRules:
    """Return the default rules, using SentencePiece and multilingual byte-level vocabularies."""
    return QualityRules(
        [tokenizer_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES]
    )
