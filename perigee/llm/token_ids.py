"""Token ids of whole text columns.

Vocabularies that only split a text and merge its bytes are handed to
``tiktoken``, which makes the same merges several times faster.  For others
each distinct word is tokenized once: tokenizers split a text at blanks before
they merge, so the ids of a text are the ids of its words in a row.  A batch is
cut into words with array operations, and only words not met before are
tokenized; where the vocabulary marks the ends of words, ``tiktoken`` merges all
of these in one call.  Texts that contain an added token, such as ``<|endoftext|>``, go
there whole.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from perigee.llm.worker import worker_store

#: Words remembered per generation; two generations are kept in each worker.
REMEMBERED = 100_000
#: Bytes of text tokenized at a time.
TEXT_BYTES = 2 << 20
#: Bytes of text searched for cuts at a time.
STRETCH = 1 << 15
#: What a byte can be; a byte may be several of these.
_SPACE, _OTHER_BLANK, _LETTER, _SIGN, _HIGH, _UNSURE = (1 << i for i in range(6))


def _kinds() -> bytes:
    """The kinds of every byte."""
    kinds = bytearray(256)
    members = {
        _SPACE: [0x20],
        _OTHER_BLANK: range(0x09, 0x0E),
        _LETTER: [*range(0x41, 0x5B), *range(0x61, 0x7B)],
        _SIGN: [*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)],
        _HIGH: range(0x80, 0x100),
        # First bytes of characters that may be blank outside ASCII; no cut is made beside these.
        _UNSURE: [0xC2, 0xE1, 0xE2, 0xE3],
    }
    for kind, held in members.items():
        for byte in held:
            kinds[byte] |= kind
    return bytes(kinds)


_KINDS = _kinds()


def word_cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions in UTF-8 ``data`` where a text starts or tokenizers surely separate: around single blanks between words, and after a letter before a sign."""
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    kind = np.frombuffer(data.tobytes().translate(_KINDS), np.uint8)
    # Short stretches stay in the processor's cache. Cuts need one byte after them and three before.
    for start in range(3, len(data) - 1, STRETCH):
        end = min(start + STRETCH, len(data) - 1)
        here, after, before = kind[start:end], kind[start + 1 : end + 1], kind[start - 1 : end - 1]
        apart = (here & (_SPACE | _OTHER_BLANK) != 0) & ((after | before) & (_SPACE | _OTHER_BLANK) == 0)
        earlier = kind[start - 2 : end - 2] | kind[start - 3 : end - 3]
        apart &= (after & _UNSURE == 0) & ((before & _HIGH == 0) | (earlier & _UNSURE == 0))
        # A space belongs to the word that follows; any other blank stands alone.
        cut[start:end] |= apart
        cut[start + 1 : end + 1] |= apart & (here & _OTHER_BLANK != 0)
    cut[1:-1] |= (kind[:-1] & _LETTER != 0) & (kind[1:] & _SIGN != 0)
    return np.flatnonzero(cut)


def _byte_letters() -> dict[int, str]:
    """The visible character that byte-level vocabularies write for each byte: itself, or the next one from 256 on."""
    shown = {b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)}


#: How byte-level vocabularies split a text before they merge; possessive where nothing that follows could need a shorter match.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: Longer runs of white space overflow the stack of the pattern above.
_MOST_WHITE = 100_000


def byte_merges(vocabulary: str):
    """A ``tiktoken`` encoding that gives the same ids, or None if the tokenizer file asks for more than splitting and merging bytes."""
    import tiktoken

    spec = json.loads(vocabulary)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    plain = (split.get("type"), split.get("use_regex"), split.get("add_prefix_space")) == ("ByteLevel", True, False)
    changes = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
    if not plain or spec["normalizer"] or model["type"] != "BPE" or any(model.get(c) for c in changes):
        return None
    ids, letters = model["vocab"], _byte_letters()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    order = [ids[m] for m in merged]
    if order != sorted(order):  # ids stand for the order of merges there
        return None
    back = {letter: byte for byte, letter in letters.items()}
    ranks = {bytes(back[c] for c in token): ids[token] for token in [*letters.values(), *merged]}
    return tiktoken.Encoding("merges", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def word_merges(vocabulary: str):
    """A ``tiktoken`` encoding of normal words of letters, each ended by a line feed, for vocabularies that mark the end of a word; else None.

    The line feed joins the byte before it first, as the vocabulary's last
    characters of words come before all merges.
    """
    import tiktoken

    model = json.loads(vocabulary)["model"]
    end = model.get("end_of_word_suffix")
    if model["type"] != "BPE" or not end or any(model.get(c) for c in ("dropout", "continuing_subword_prefix", "ignore_merges")):
        return None
    ids, letters = model["vocab"], _byte_letters()
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    order = [*sorted(ids[c + end] for c in letters.values()), *(ids[m] for m in merged)]
    if order != sorted(order):  # ids stand for the order of merges there
        return None
    back = {letter: byte for byte, letter in letters.items()}

    def written(token: str) -> bytes:
        return bytes(back[c] for c in token.removesuffix(end)) + b"\n" * token.endswith(end)

    ranks = {bytes([byte]): ids[letter] for byte, letter in letters.items()}
    ranks |= {written(token): ids[token] for token in [*(c + end for c in letters.values()), *merged]}
    return tiktoken.Encoding("words", pat_str=r"[^\n]+\n", mergeable_ranks=ranks, special_tokens={})


class WordTokenizer:
    """Encodes text columns with the contents of a byte-level tokenizer file."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.added = list(self.tokenizer.get_added_tokens_decoder().values())
        self.letters = _byte_letters()
        self.merges = byte_merges(vocabulary)
        self.word_merges = None if self.merges else word_merges(vocabulary)
        if self.word_merges:
            vocab, end = self.tokenizer.get_vocab(with_added_tokens=False), self.tokenizer.model.end_of_word_suffix
            #: Which ids end a word.
            self.ending = np.isin(np.arange(self.word_merges.n_vocab), [i for token, i in vocab.items() if token.endswith(end)])
        #: Words remembered, in two generations: the old one goes when the young one is full.
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def forget(self) -> None:
        """Give back the memory of all words."""
        self.young, self.old = {}, {}
        pa.default_memory_pool().release_unused()

    def _merge_each(self, words: list[str]) -> tuple[bytes, list[int]]:
        """The ids of normal words of letters in a row, and the byte where each word starts (one more entry than words)."""
        merge, blank, letters = self.tokenizer.model.tokenize, self.letters[0x20], self.letters
        ends, ids = [0], []
        for form in words:
            if form.isascii():
                form = blank + form[1:] if form[0] == " " else form
            else:
                form = form.encode().decode("latin-1").translate(letters)
            ids += [t.id for t in merge(form)]
            ends.append(4 * len(ids))
        return array("I", ids).tobytes(), ends

    def _learn(self, words: list[str]) -> None:
        """Tokenize unseen words; those of letters only are one unit, which the merge model takes directly."""
        bare = [w.removeprefix(" ") for w in words]
        letters = list(map(str.isalpha, bare))
        known = forms = list(compress(words, letters))
        if known and self.tokenizer.normalizer:
            forms = self.tokenizer.normalizer.normalize_str(" ".join(compress(bare, letters))).split(" ")
            units = [pair for pair in zip(known, forms, strict=True) if pair[1].isalpha()]
            known, forms = [word for word, _ in units], [form for _, form in units]
        if self.word_merges and known:
            ids = np.array(self.word_merges.encode_ordinary("\n".join(forms) + "\n"), "<u4")
            ends = [0, *(4 * np.flatnonzero(self.ending[ids]) + 4).tolist()]
            coded = ids.tobytes()
        else:
            coded, ends = self._merge_each(forms)
        self.young.update({w: coded[i:j] for w, i, j in zip(known, ends[:-1], ends[1:], strict=True)})
        for word in words:
            if word not in self.young:
                self.young[word] = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if len(self.young) > REMEMBERED:
            self.old, self.young = self.young, {}
        young, old = self.young, self.old
        missing = [w for w in words if w not in young]
        young.update({w: old[w] for w in missing if w in old})
        self._learn([w for w in missing if w not in young])
        return list(map(young.__getitem__, words))

    def _with_added_token(self, texts: pa.Array) -> np.ndarray:
        """Which texts contain an added token, as written or, where the tokenizer looks for it there, in normal form."""
        found = np.zeros(len(texts), bool)
        for token in self.added:
            found |= pc.match_substring(texts, token.content).to_numpy(zero_copy_only=False)
        normalizer, later = self.tokenizer.normalizer, [t.content for t in self.added if t.normalized]
        if normalizer and later:
            forms = [normalizer.normalize_str(t) for t in texts.to_pylist()]
            later = [normalizer.normalize_str(t) for t in later]
            found |= np.array([any(t in form for t in later) for form in forms], bool)
        return found

    def _with_long_blanks(self, texts: pa.Array) -> np.ndarray:
        """Which texts hold more white space in a row than the split pattern can take."""
        found = np.zeros(len(texts), bool)
        for i in np.flatnonzero(pc.binary_length(texts).to_numpy() > _MOST_WHITE):
            found[i] = any(m.end() - m.start() > _MOST_WHITE for m in re.finditer(r"\s{2,}", texts[int(i)].as_py()))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text starts (one more entry than texts); null is empty."""
        texts = pa.array(texts.fill_null(""), pa.large_string())
        whole = self._with_added_token(texts)
        encode = self._encode_words
        if self.merges:
            whole |= self._with_long_blanks(texts)
            encode = self._encode_merges
        if not whole.any():
            return encode(texts)
        ids, starts = encode(pc.if_else(pa.array(whole), pa.scalar("", pa.large_string()), texts))
        own = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts.filter(pa.array(whole)).to_pylist()]
        sizes = np.zeros(len(texts), np.int64)
        sizes[whole] = [len(i) for i in own]
        ids = np.insert(ids, np.repeat(starts[:-1], sizes), np.concatenate(own).astype(ids.dtype))
        return ids, starts + np.append(0, np.cumsum(sizes))

    def _encode_merges(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [array("I", self.merges.encode_ordinary(text.as_py())) for text in texts]
        return np.frombuffer(b"".join(ids), "<u4"), np.append(0, np.cumsum([len(i) for i in ids], dtype=np.int64))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        # The buffer may hold more texts than these.
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        cuts = word_cuts(data, offsets)
        words = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
        coded = words.dictionary_encode()
        ids = self._ids_of(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        index = coded.indices.to_numpy()
        lengths = sizes[index]
        ends = np.cumsum(lengths)
        shift = (np.cumsum(sizes) - sizes)[index] - (ends - lengths)
        out = flat[np.repeat(shift, lengths) + np.arange(ends[-1] if len(ends) else 0)]
        word_starts = np.append(0, ends)
        return out, word_starts[np.searchsorted(cuts, offsets)]


def worker_tokenizer(vocabulary: str) -> WordTokenizer:
    """The worker's tokenizer for this vocabulary, made on first use."""
    store = worker_store().setdefault("tokenizers", {})
    key = hash(vocabulary)
    if key not in store:
        store[key] = WordTokenizer(vocabulary)
    return store[key]


def encode_slices(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize ``doc_id, text`` batches a bounded piece of text at a time: the doc_ids, all ids in a row, and where each text starts.

    Neither words nor texts are held longer than the task needs them.
    """
    tokenizer = worker_tokenizer(vocabulary)
    try:
        for batch in batches:
            for part in slices(batch, 1, TEXT_BYTES):
                own_ids = part.column(0).take(pa.array(np.arange(len(part))))  # a copy, which does not keep the texts alive
                coded = tokenizer.encode(part.column(1))
                part = None
                yield own_ids, *coded
            batch = None
    finally:
        tokenizer.forget()


def slices(batch: pa.RecordBatch, text_column: int, most_bytes: int = 8 << 20):
    """Cut a batch into row ranges of bounded text; a single longer text stands alone."""
    sizes = np.asarray(pa.compute.binary_length(batch.column(text_column)).fill_null(0))
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > most_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(batch):
        yield batch.slice(start)


def checksum_ids(rows: DataFrame) -> DataFrame:
    """Put ``ids_crc32``, of the ids as little-endian unsigned 32-bit numbers, in place of the column ``ids``."""
    at = rows.columns.index("ids")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema]
    fields[at] = "ids_crc32 long"
    names = [*rows.columns[:at], "ids_crc32", *rows.columns[at + 1 :]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            flat, edges = lists.values.to_numpy().astype("<u4"), lists.offsets.to_pylist()
            columns = batch.columns
            columns[at] = pa.array([zlib.crc32(flat[a:b]) for a, b in zip(edges, edges[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(run, ", ".join(fields))
