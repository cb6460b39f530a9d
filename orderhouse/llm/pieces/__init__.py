"""Sample distinct SentencePiece segmentations of documents and decode them."""

from orderhouse.llm.pieces.coding import decode_pieces, sample_pieces
from orderhouse.llm.pieces.model import PieceModel

__all__ = ["PieceModel", "decode_pieces", "sample_pieces"]
