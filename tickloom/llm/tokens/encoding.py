"""Encode texts as token IDs."""

import os
from array import array
from collections.abc import Sequence
from functools import cached_property

from tokenizers import Tokenizer

from tickloom.llm.tokens.chunks import ChunkEncoder
from tickloom.llm.tokens.memory import ChunkCache

ID_BYTES = 4

_PROBE_CHUNKS = ["It's", " a", "\nsmall", "  probe,", " \n\tcut", " 4", " times", " "]


class TokenIdEncoder(ChunkEncoder):
    """Encodes text as little-endian uint32 token IDs, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._definition = tokenizer_json
        *chunk_encodings, full_encoding = self.code_chunks(
            [*_PROBE_CHUNKS, "".join(_PROBE_CHUNKS)]
        )
        if b"".join(chunk_encodings) != full_encoding:
            raise ValueError(
                "This tokenizer does not encode words independently of each other"
            )

    def code_chunks(self, chunks: Sequence[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]

    def __getstate__(self) -> dict:
        return {"_known": ChunkCache(), "_definition": self._definition}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
