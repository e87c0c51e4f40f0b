"""Token ids of a byte-level byte-pair tokenizer, merged by rank where that is proven equal."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How the tokenizer splits a text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters whose classes (letter, number, space) are the same in every Unicode version.
_OTHER = re.compile("[^\x00-\x7f\xa1-ȳ‐-‧]")


def _byte_signs() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _plain(settings: dict, signs: dict[str, int]) -> bool:
    """Whether a tokenizer takes texts as they are, splits them by ``WORDS`` and merges any bytes."""
    split, model = settings.get("pre_tokenizer") or {}, settings["model"]
    return (
        not settings.get("normalizer")
        and split.get("type") == "ByteLevel"
        and not split.get("add_prefix_space", True)
        and split.get("use_regex", True)
        and model.get("type", "BPE") == "BPE"
        and not any(model.get(name) for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix"))
        and signs.keys() <= model["vocab"].keys()
    )


class ByteEncoder:
    """Encodes texts as the tokenizer of a JSON file does, without added special tokens.

    Merging the pair whose union has the lowest id, whichever pair it is, is much faster than
    following the tokenizer's list of merges. Both give the same ids if each merge makes the
    next higher id and the tokenizer turns the text of every single token into that token: a
    pair that only the faster way would merge would have been left apart there. This is
    checked once for each vocabulary, and that the tokenizer neither changes texts before it
    splits them nor splits them in another way; otherwise, and for texts with special tokens, characters
    that Unicode versions class differently or spaces by the hundred thousand in a row, the
    tokenizer itself does the work.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.fast, settings, signs = None, json.loads(tokenizer), _byte_signs()
        if not _plain(settings, signs):
            return
        model = settings["model"]
        vocabulary = {t: i for t, i in model["vocab"].items() if t not in self.special}
        made = [vocabulary.get("".join(m.split(" ") if isinstance(m, str) else m), -1) for m in model["merges"]]
        if made == sorted(set(made)) and all(
            len(found := self.tokenizer.model.tokenize(t)) == 1 and found[0].id == i for t, i in vocabulary.items()
        ):
            ranks = {bytes(signs[c] for c in t): i for t, i in vocabulary.items()}
            self.fast = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> np.ndarray:
        if self.fast is not None and not _OTHER.search(text) and not any(s in text for s in self.special):
            try:
                return self.fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:  # the run of spaces outgrows the stack of the faster way's pattern
                pass
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether a sentence or line may end with it."""
        n = self.tokenizer.get_vocab_size()
        return np.array([bool(re.search(r"[.!?。！？\n]\W*$", self.tokenizer.decode([i]))) for i in range(n)])


@lru_cache(maxsize=1)
def byte_encoder(tokenizer: str) -> ByteEncoder:
    """The encoder of a tokenizer's JSON text; a worker process builds it once."""
    return ByteEncoder(tokenizer)
