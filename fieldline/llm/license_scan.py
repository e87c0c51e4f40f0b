"""License notices in texts: exact phrases, and short notices with a few letters changed.

A notice that may differ by k edits is split into k + 1 seeds. Whatever the edits, one seed
stands in the text unchanged, so a single pass for all seeds finds every candidate place.
There a bounded-error match of the whole notice confirms it and counts the edits.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldline.llm.arrow_text import map_texts

#: Phrases that name a license wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: What short notices call a license, in words, by its label. What braces hold tells licenses
#: apart and has to stand there exactly; the wording around it may hold typing errors.
NAMES = {
    "mit": ["the {mit} license"],
    "apache-2": ["the apache license version {2 0}", "the apache license {2 0}"],
    "bsd-2": ["the {2} clause bsd license", "the bsd {2} clause license", "the {simplified} bsd license"],
    "bsd-3": ["the {3} clause bsd license", "the bsd {3} clause license", "the {new} bsd license"],
    "isc": ["the {isc} license"],
    "zlib": ["the {zlib} license"],
    "boost-1": ["the boost software license version {1 0}", "the boost software license {1 0}"],
    "gpl-2": ["the gnu general public license version {2}", "the gnu general public license v{2}", "the gnu {gpl} v{2}"],
    "gpl-3": ["the gnu general public license version {3}", "the gnu general public license v{3}", "the gnu {gpl} v{3}"],
    "lgpl-2.1": ["the gnu lesser general public license version {2 1}", "the gnu lesser general public license v{2 1}"],
    "lgpl-3": ["the gnu lesser general public license version {3}", "the gnu lesser general public license v{3}"],
    "agpl-3": ["the gnu affero general public license version {3}", "the gnu affero general public license v{3}"],
    "gfdl": ["the gnu free documentation license"],
    "mpl-1.1": ["the mozilla public license version {1 1}", "the mozilla public license v {1 1}"],
    "mpl-2": ["the mozilla public license version {2 0}", "the mozilla public license v {2 0}"],
    "epl-1": ["the eclipse public license version {1 0}", "the eclipse public license v{1 0}"],
    "epl-2": ["the eclipse public license version {2 0}", "the eclipse public license v{2 0}"],
    "eupl-1.2": ["the european union public license version {1 2}", "the european union public license v {1 2}"],
    "cddl-1": ["the common development and distribution license version {1 0}"],
    "artistic-2": ["the artistic license {2 0}"],
    "ms-pl": ["the microsoft public license"],
    "psf-2": ["the python software foundation license version {2}"],
    "postgresql": ["the postgresql license"],
    "ofl-1.1": ["the sil open font license version {1 1}"],
    "odbl-1": ["the open database license"],
    "wtfpl": ["the {wtfpl}"],
    "unlicense": ["the {unlicense}"],
    "cc0": ["{cc0 1 0}", "the creative commons zero license"],
    "cc-by": ["cc by {1 0}", "cc by {2 0}", "cc by {3 0}", "cc by {4 0}", "a creative commons attribution {4 0} international license"],
    "cc-by-sa": ["cc by {sa}", "a creative commons attribution {sharealike}"],
    "cc-by-nd": ["cc by {nd}", "a creative commons attribution {noderivatives}"],
    "cc-by-nc": [f"cc by {{nc {v} 0}}" for v in "1234"] + ["a creative commons attribution {noncommercial 4 0}"],
    "cc-by-nc-sa": ["cc by {nc sa}", "a creative commons attribution {noncommercial sharealike}"],
    "cc-by-nc-nd": ["cc by {nc nd}", "a creative commons attribution {noncommercial noderivatives}"],
}
#: What stands before the name, as in "licensed under" or "subject to the terms of".
OPENINGS = ("under ", "terms of ")
#: First words of full license texts.
FULL_TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
}
NOTICES = {opening + name: label for label, names in NAMES.items() for name in names for opening in OPENINGS} | FULL_TEXTS
MAX_EDITS = 2

_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)

Notice = tuple[str, int, int, int]  # label, first word, words, edits


class NoticeFinder:
    """Finds notices with up to ``edits`` edits, none of them in braces, in words joined by spaces."""

    def __init__(self, notices: dict[str, str], edits: int = MAX_EDITS):
        self.edits, self.notices = edits, []
        seeds: dict[str, list[tuple[int, int]]] = {}
        for n, (marked, label) in enumerate(notices.items()):
            notice = marked.replace("{", "").replace("}", "")
            self.notices.append((notice, label, regex.findall(r"{(.*?)}", marked), _pattern(marked, edits)))
            bounds = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(bounds, bounds[1:], strict=False):
                seeds.setdefault(notice[a:b], []).append((n, a))
        self.seeds = ahocorasick.Automaton()
        for seed, places in seeds.items():
            self.seeds.add_word(seed, (len(seed), places))
        self.seeds.make_automaton()

    def fuzzy(self, line: str) -> list[Notice]:
        """Notices in a text's words, each place once, in the order of their ends."""
        found, done, spaces = [], [0] * len(self.notices), None
        for end, (size, places) in self.seeds.iter(line):
            for n, offset in places:
                notice, label, exact, pattern = self.notices[n]
                start = end + 1 - size - offset
                if start + self.edits < done[n]:
                    continue  # another seed of a place already confirmed
                low, high = max(0, start - self.edits), start + len(notice) + self.edits
                if any(line.find(part, low, high) < 0 for part in exact):
                    continue
                match = pattern.search(line, low, high)
                if match and sum(match.fuzzy_counts) <= self.edits:
                    done[n] = match.end()
                    spaces = _spaces(line) if spaces is None else spaces
                    first = int(np.searchsorted(spaces, match.start(), "right"))
                    found.append((label, first, len(match[0].split()), sum(match.fuzzy_counts)))
        return found


def _pattern(marked: str, edits: int) -> regex.Pattern:
    """The best match of a notice whose parts in braces are exact and end with their word."""
    parts = regex.split(r"[{}]", marked)  # every second one stood in braces
    loose = [f"(?:{regex.escape(p)}){{e<={edits}}}" if p else "" for p in parts[::2]]
    exact = [f"(?<![0-9a-z]){p}(?![^ ])" if parts[2 * i][-1:] in ("", " ") else f"{p}(?![^ ])" for i, p in enumerate(parts[1::2])]
    return regex.compile("(?b)" + "".join(a + b for a, b in zip(loose, [*exact, ""], strict=True)))


def _spaces(line: str) -> np.ndarray:
    """Where the spaces stand; those before a place are the words before it."""
    return np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 0x20)


def exact_places(line: str, phrases: dict[str, str]) -> list[tuple[int, str]]:
    """First word and label of every place where a phrase's words stand in a row."""
    line, found = f" {line} ", []
    for phrase, label in phrases.items():
        at, word, seen = line.find(f" {phrase} "), 0, 0
        while at >= 0:
            word, seen = word + line.count(" ", seen, at), at
            found.append((word, label))
            at = line.find(f" {phrase} ", at + 1)
    return sorted(found)


def scan_licenses(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """``keep`` plus n_words, places and notices of every row's whole text.

    Words are runs of digits, letters a-z (A-Z lower-cased) and all characters beyond ASCII.
    places: (first word, label) of the exact phrases. notices: (label, first word, words,
    edits) of the notices found with up to two edits, counted in bytes. Null and empty texts
    have none; repeated rows are scanned each; other columns are ignored.
    """

    def make():
        finder = NoticeFinder(NOTICES)

        def step(texts: pa.Array) -> list[pa.Array]:
            sizes, places, notices = [], [], []
            for text in texts.to_pylist():
                words = (text or "").encode().translate(_WORD_BYTES).split()
                line = b" ".join(words).decode("latin-1")
                sizes.append(len(words))
                places.append([{"word": w, "label": x} for w, x in exact_places(line, PHRASES)])
                notices.append([dict(zip(("label", "word", "words", "edits"), x, strict=True)) for x in finder.fuzzy(line)])
            place = pa.struct([("word", pa.int64()), ("label", pa.string())])
            notice = pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int64()), ("edits", pa.int32())])
            return [pa.array(sizes, pa.int64()), pa.array(places, pa.list_(place)), pa.array(notices, pa.list_(notice))]

        return step

    added = (
        "n_words BIGINT, places ARRAY<STRUCT<word: BIGINT, label: STRING>>, "
        "notices ARRAY<STRUCT<label: STRING, word: BIGINT, words: BIGINT, edits: INT>>"
    )
    return map_texts(docs, keep, text_col, make, added)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document; the score is 1 for an exact phrase and falls with edits."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    closest = F.array_min("notices.edits")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("places.label", "notices.label")), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce(1 - closest / (2.0 * (MAX_EDITS + 1)), F.lit(0.0)))
        .alias("score"),
    )
