"""Compare optimized tokenization with direct ``Tokenizer.encode`` calls on synthetic text."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from adrank.llm.corpus import tokenizer_file
from adrank.llm.kernels.tokens import cut_pieces

FRAGMENTS = [
    *(
        "The",
        "the",
        "HOUSE",
        "Ünd",
        "été",
        "Straße",
        "İ",
        "ΟΣ",
        "'S",
        "'ll",
        "<|endoftext|>",
    ),
    *(
        "<|ENDOFTEXT|>",
        "e\u0301",
        "\u0301",
        "\u00a0",
        "\x1c",
        "😀",
        "42",
        *".,;:!?-",
        *"    \n\t",
    ),
]


@pytest.mark.parametrize(
    "name, changes",
    [
        ("word_bpe_49k.json", {}),
        ("word_bpe_49k.json", {"normalizer": normalizers.NFC()}),
        ("word_bpe_49k.json", {"pre_tokenizer": pre_tokenizers.WhitespaceSplit()}),
        ("byte_bpe_50k.json", {}),
    ],
    ids=["folding", "cased", "marks attached", "spaces kept"],
)
def test_token_ids_match_direct_encoding(name, changes):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for component, replacement in changes.items():
        setattr(tokenizer, component, replacement)
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(20))) for _ in range(5_000)
    ]
    text_batches = [["", " "], ["only lower case"], ["42"], random_texts]

    batches = (
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        for texts in text_batches
    )
    pieces = pa.Table.from_batches(cut_pieces(tokenizer.to_str(), 1, 4096, batches))
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in pieces["ids"].to_pylist()
    ] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for texts in text_batches
        for text in texts
    ]
