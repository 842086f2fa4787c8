import zlib

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder
from ledgerlens.llm.packing import pack, pack_lengths, packed_sequences, token_pieces


def test_encoder_agrees_with_public_tokenizer(ranks):
    with open(ranks, "rb") as file:
        encoder = BytePairEncoder(file.read(), remembered=100)
    public = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})
    parts = ["a", "The", " ", "  ", "\n", " \n", "\t", "é", "ß", "中", "12", "'s", "...", "-", "\x1c", "\x85", "　", "😀", "\0", "zzz"]

    @settings(max_examples=150, deadline=None)
    @given(st.lists(st.lists(st.sampled_from(parts)).map("".join), min_size=1, max_size=8))
    def agrees(texts):
        for text, ids in zip(texts, encoder.encode_batch(texts), strict=True):
            assert ids.tolist() == public.encode_ordinary(text)
            assert encoder.decode(ids) == text.encode()

    agrees()
    for text in ("a" * 3000, "", "xy" * 40 + " end", " " * 200):
        assert encoder.encode_batch([text])[0].tolist() == public.encode_ordinary(text)


def test_pieces_and_sequences(spark, odd_docs, no_docs, ranks):
    library = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    pieces = token_pieces(odd_docs, ranks, 2, length=64, with_ids=True)
    placed = pack(pieces, 64).toPandas()
    for (doc_id, text), n in odd_docs.select("doc_id", "text").toPandas().value_counts(dropna=False).items():
        if n == 1 and doc_id == doc_id:
            own = placed[placed.doc_id == doc_id].sort_values("piece")
            ids = np.frombuffer(b"".join(own.ids), dtype=np.uint32).tolist()
            assert ids == [*library.encode(text if isinstance(text, str) else "", add_special_tokens=False).ids, 2]
            assert own.start.tolist() == [0, *own.length.cumsum()][:-1]
            assert all(own.length[own.piece > 0] == 64)
            assert [zlib.crc32(i) for i in own.ids] == own.ids_crc32.tolist()
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()][:-1]
        assert own.length.sum() <= 64
    whole = packed_sequences(pieces, 64).toPandas()
    assert sum(map(len, whole.ids)) == placed.length.sum()
    assert pack(token_pieces(no_docs, ranks, 2)).count() == 0


def fewest_sequences(lengths, capacity):
    """By trying every way to share out the pieces."""
    fewest = len(lengths)

    def place(rest, fills):
        nonlocal fewest
        if len(fills) >= fewest:
            return
        if not rest:
            fewest = len(fills)
            return
        for k, fill in enumerate(fills):
            if fill + rest[0] <= capacity:
                place(rest[1:], [*fills[:k], fill + rest[0], *fills[k + 1 :]])
        place(rest[1:], [*fills, rest[0]])

    place(sorted(lengths, reverse=True), [])
    return fewest


def test_local_search_finds_the_fewest_sequences():
    random = np.random.default_rng(5)
    for _ in range(200):
        lengths = random.integers(1, 11, random.integers(1, 10))
        sequence, _ = pack_lengths(lengths, 10)
        assert np.bincount(sequence, weights=lengths).max() <= 10
        assert sequence.max() + 1 == fewest_sequences(lengths.tolist(), 10)


def test_exchanges_save_sequences():
    # Taking the longest piece that fits, without exchanges, needs one sequence more.
    for lengths in ([9, 6, 5, 3, 2, 2, 2], [5, 4, 3, 3, 3, 2]):
        sequence, _ = pack_lengths(np.array(lengths), 10)
        assert sequence.max() + 1 == -(-sum(lengths) // 10)


def test_packing_wastes_little(spark, small, ranks):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    lengths = token_pieces(docs, ranks, 2).toPandas()["length"].to_numpy()
    sequence, offset = pack_lengths(lengths, 1024)
    assert (offset + lengths).max() <= 1024
    assert sequence.max() + 1 <= -(-lengths.sum() // 1024) + 1
