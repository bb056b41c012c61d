"""Token counts and piece ids against the tokenizers' own libraries."""

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellarlake.llm.piece_codec import encode_texts, with_decoded_text, with_piece_ids
from cellarlake.llm.token_counts import with_token_counts


def test_token_counts_equal_the_library(odd, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    rows = with_token_counts(odd, path).collect()
    assert len(rows) == 11 and rows[0].score == "old"
    for row in rows:
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)
    assert with_token_counts(odd.limit(0), path).count() == 0


def test_piece_ids_equal_the_library_and_decode(odd, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=path)
    rows = with_decoded_text(with_piece_ids(odd, path), path).collect()
    assert len(rows) == 11
    for row in rows:
        assert row.piece_ids == library.encode(row.text or "") and row.n_pieces == len(row.piece_ids)
        assert row.decoded == (row.text or "")


def test_runs_of_spaces_merge_as_in_the_library(tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=path)
    texts = [" " * n + end for n in range(50) for end in ("", "the", "日")]
    assert [i.tolist() for i in encode_texts(path, texts)] == library.encode(texts)
