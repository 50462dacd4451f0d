"""Exact token ids of many texts at once.

Public tokenizers spend most of their time on words they have already seen.  The
encoders here cut texts before each run of white space, encode every distinct piece
of a slice once, and put the ids back together.  Byte-level and word-level
vocabularies never join a token across such a cut, so the ids are those of the whole
text.  An encoder tries that on a probe text first and falls back to whole texts
for any tokenizer that fails it.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricestar.llm.tables import text_slices

CUT = "\x00"
SPACE_RUN = r"([ \t\n\r]+)"
# White space that tokenizers and this module may judge differently, and the cut mark
# itself: texts that hold any of it are encoded whole.
UNCUT = r"[\x00\x0b\x0c\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
PROBE = "It's  a b\n\n  cd'll\t12 345 é!? \n x--y   z\r\n<s> ÀÉ ..  "
PIECES_AT_ONCE = 20_000
#: Pieces whose ids an encoder remembers, about 100 MB; later ones are encoded once per slice.
MOST_KNOWN = 600_000


class Encoder:
    """Token ids by a vocabulary file: ``.json`` for tokenizers, ``.model`` for sentencepiece."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode_list = lambda texts: model.encode(texts, num_threads=1)
            self.size = model.get_piece_size()
            self.byte_ids = np.array([model.is_byte(i) for i in range(self.size)])
        else:
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.encode_list = lambda texts: [
                e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self.size = tokenizer.get_vocab_size()
            self.byte_ids = np.zeros(self.size, bool)
        self.known: dict[str, int] = {}
        self.known_ids = self._ids(pa.array([], pa.string()))
        whole = self._ids(pa.array([PROBE]))
        self.cuts = self._cut_ids(pa.array([PROBE])).equals(whole)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """A list of ids per text; a null text counts as empty."""
        texts = pc.fill_null(texts, "")
        parts = [self._encode_slice(part) for part in text_slices(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.uint32()))

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        if not self.cuts:
            return self._ids(texts)
        uncut = pc.match_substring_regex(texts, UNCUT)
        if not pc.any(uncut).as_py():
            return self._cut_ids(texts)
        both = pa.concat_arrays([self._cut_ids(texts.filter(pc.invert(uncut))), self._ids(texts.filter(uncut))])
        return both.take(pa.array(np.argsort(np.argsort(uncut.to_numpy(zero_copy_only=False), kind="stable"))))

    def _cut_ids(self, texts: pa.Array) -> pa.ListArray:
        pieces = pc.split_pattern(pc.replace_substring_regex(texts, SPACE_RUN, CUT + r"\1"), CUT)
        codes = pieces.flatten().dictionary_encode()
        distinct = codes.dictionary.to_pylist()
        at = np.fromiter((self.known.get(piece, -1) for piece in distinct), np.int64, len(distinct))
        new = np.flatnonzero(at < 0)
        at[new] = len(self.known) + np.arange(len(new))
        all_ids = pa.concat_arrays([self.known_ids, self._ids(codes.dictionary.take(pa.array(new)))])
        room = min(MOST_KNOWN - len(self.known), len(new))
        if room:
            self.known.update((distinct[i], int(at[i])) for i in new[:room])
            self.known_ids = pa.concat_arrays([all_ids.slice(0, len(self.known))])
        ids = all_ids.take(pa.array(at[codes.indices.to_numpy()]))
        ends = ids.offsets.to_numpy()[pieces.offsets.to_numpy()]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.values)

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        lengths, flat = [np.zeros(1, np.int64)], [np.zeros(0, np.uint32)]
        for some in batched(texts.to_pylist(), PIECES_AT_ONCE):
            ids = self.encode_list(list(some))
            lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            flat.append(np.fromiter(chain.from_iterable(ids), np.uint32, lengths[-1].sum()))
        return pa.ListArray.from_arrays(
            pa.array(np.cumsum(np.concatenate(lengths)), pa.int32()), pa.array(np.concatenate(flat)))


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    """The encoder for a file, loaded once per Python worker."""
    return Encoder(path)
