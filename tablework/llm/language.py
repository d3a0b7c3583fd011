"""Language identification by compression.

Each language has a dictionary of sample text. Only words count: case, digits and marks are
levelled before anything is compressed. A text is compressed piece by piece with
every dictionary; the language whose dictionary makes it smallest wins. Where the
runner-up comes close, the answer is marked as not reliable.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame

from tablework.llm import textarrays as ta
from tablework.llm.labelled import sample_rows, texts_of

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
PIECE_BYTES = 4096
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))
#: Matches from four bytes on are worth more here than speed.
_SETTINGS = {"strategy": zstandard.STRATEGY_LAZY2, "min_match": 4, "window_log": 17, "hash_log": 15,
             "chain_log": 16, "search_log": 4, "write_content_size": False, "write_checksum": False,
             "write_dict_id": False}


def words_only(text: str) -> bytes:
    """Lower-cased words with one space between them; letters beyond ASCII stay as they are."""
    return b" ".join(text.encode("utf-8", "replace").translate(_WORDS).split())


def spread_excerpts(text: str, size: int, parts: int = 4) -> str:
    """About ``size`` characters from evenly spread places of a text, from line starts on
    where there are any. A shorter text is taken whole."""
    if len(text) <= size:
        return text
    step, found = len(text) // parts, []
    for begin in range(0, parts * step, step):
        line = text.find("\n", begin, begin + step) + 1 if begin else 0
        found.append(text[line or begin:][:size // parts])
    return "\n".join(found)


@dataclass
class LanguageModel:
    """Sample text of each language, as raw dictionary content."""

    samples: dict[str, bytes]

    def __post_init__(self) -> None:
        self._compress = None

    def __getstate__(self) -> dict:
        return {"samples": self.samples, "_compress": None}

    def sizes(self, text: str) -> np.ndarray:
        """Compressed bytes of the whole text with each language's dictionary."""
        if self._compress is None:
            self._compress, settings = [], zstandard.ZstdCompressionParameters(**_SETTINGS)
            for sample in self.samples.values():
                content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                content.precompute_compress(compression_params=settings)
                self._compress.append(zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress)
        raw = words_only(text)
        pieces = [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
        return np.array([sum(len(compress(p)) for p in pieces) for compress in self._compress], np.float64)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """(language, score from 0 to 1, margin of the runner-up as a share of the size)."""
        if not text or not self.samples or not _LETTER.search(text):
            return UNDETERMINED, 0.0, 0.0
        sizes = self.sizes(text)
        best = int(sizes.argmin())
        excess = sizes / sizes[best] - 1
        margin = float(np.partition(excess, 1)[1]) if len(sizes) > 1 else 1.0
        return list(self.samples)[best], float(1 / np.exp(-50 * excess).sum()), margin


def fit_language(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                 docs_per_language: int = 60, sample_bytes: int = 1 << 16) -> LanguageModel:
    """Take ``sample_bytes`` of text for each language, in equal parts from at most
    ``docs_per_language`` documents, so no single document fills a dictionary. Each part comes
    from several places of its document. Lines that
    several of these documents share, such as licence notices, teach nothing."""
    chosen = sample_rows(docs, key, [lang], docs_per_language)
    share = sample_bytes // docs_per_language

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [spread_excerpts(t or "", share * 3) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(cut, pa.string()), batch.column(1)], names=["sample", "lang"])

    rows = sorted(texts_of(docs, chosen, key, text).mapInArrow(excerpts, "sample string, lang string").collect(),
                  key=lambda r: (r.lang, r.sample))
    lines = Counter(line for r in rows for line in set(r.sample.splitlines()))
    samples: dict[str, bytes] = {}
    for r in rows:
        own = words_only("\n".join(x for x in r.sample.splitlines() if lines[x] == 1) or r.sample)
        samples[r.lang] = samples.get(r.lang, b"") + own[:share] + b" "
    return LanguageModel({k: v[-sample_bytes:] for k, v in samples.items()})


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                      narrow: float = 0.01) -> DataFrame:
    """Replace the text column by ``lang_pred``, ``score`` and ``reliable``.

    ``lang_pred`` is ``und`` for a NULL text and one without letters. ``reliable`` is
    false there, and where the runner-up's size is within the share ``narrow``.
    """
    names = ("lang_pred", "score", "reliable")
    keep = [c for c in docs.columns if c != text and c not in names]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(batch.schema.get_field_index(text))]
            yield ta.with_columns(batch, keep, {
                "lang_pred": pa.array([f[0] for f in found], pa.string()),
                "score": pa.array([f[1] for f in found], pa.float64()),
                "reliable": pa.array([f[2] >= narrow for f in found], pa.bool_())})

    schema = docs.select(*keep).schema.add("lang_pred", "string").add("score", "double").add("reliable", "boolean")
    return docs.select(*keep, text).mapInArrow(identify, schema)
