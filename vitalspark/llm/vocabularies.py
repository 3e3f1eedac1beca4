"""Pretrained tokenizer vocabularies. They are loaded once and broadcast, so executors do not need the files."""

import base64
import json
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Pre-tokenization regex that byte-level BPE vocabularies use to split text before applying merges.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# In byte-level tokenizer JSON files, these bytes map to their own code points. The rest are remapped starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def resolve_vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of ``file_name`` in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def load_tiktoken_encoding(
    path: str, split_pattern: str = BYTE_LEVEL_SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a ``tiktoken`` rank file as an encoding with no special tokens."""
    entries = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        Path(path).stem, pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a ``tokenizers`` config to an equivalent ``tiktoken`` encoding.

    Returns None unless the tokenizer is a plain byte-level BPE whose token IDs follow the merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_plain_byte_level or config["normalizer"] or model["type"] != "BPE":
        return None
    merged_tokens = ["".join(pair) for pair in model["merges"]]
    if merged_tokens != sorted(merged_tokens, key=model["vocab"].get):
        return None

    unprintable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable_bytes)
    }
    ranks = {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    return tiktoken.Encoding(
        "converted",
        pat_str=BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def build_text_encoder(spark: SparkSession, path: str) -> Callable[[str], np.ndarray]:
    """Build an executor-side function that encodes text to token IDs using a ``tokenizers`` JSON file.

    Text is not truncated and no special tokens are added. ``tiktoken`` is used when it supports the file's merges,
    because it produces the same IDs four times as fast. It rejects text that contains an added token or a million
    consecutive spaces, in which case encoding falls back to ``tokenizers``.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc, tiktoken_bc = map(
        spark.sparkContext.broadcast,
        (tokenizer, _to_tiktoken_encoding(json.loads(tokenizer.to_str()))),
    )

    def encode_with_tokenizers(text: str) -> np.ndarray:
        return np.array(
            tokenizer_bc.value.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def encode(text: str) -> np.ndarray:
        try:
            return (
                tiktoken_bc.value.encode_to_numpy(text)
                if tiktoken_bc.value
                else encode_with_tokenizers(text)
            )
        except ValueError:
            return encode_with_tokenizers(text)

    return encode
