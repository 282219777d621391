"""Ranking configuration: the behavior to count, the window size and slide, and the number of top items."""

from dataclasses import dataclass

VIEW_BEHAVIOR = "pv"
FAVOURITE = "fav"
CART = "cart"
BUY = "buy"

MAX_TS_S = 9_999_999_999
SESSION_GAP_S = 1800


@dataclass(frozen=True)
class RankingSpec:
    """Every ``slide_s`` seconds, rank the ``top_n`` items by their ``behavior`` count in the past ``size_s`` seconds.

    Windows are ``[S, S + size_s)`` in event time for every multiple ``S`` of ``slide_s``, and are identified by their
    end in epoch milliseconds. The size does not have to be a multiple of the slide.
    """

    behavior: str = VIEW_BEHAVIOR
    size_s: int = 3600
    slide_s: int = 300
    top_n: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.size_s:
            raise ValueError(
                f"need 0 < slide_s <= size_s, got slide_s={self.slide_s} and size_s={self.size_s}"
            )
        if self.top_n < 1:
            raise ValueError(f"need top_n >= 1, got {self.top_n}")

    @property
    def size_ms(self) -> int:
        return self.size_s * 1000

    @property
    def slide_ms(self) -> int:
        return self.slide_s * 1000

    def require_whole_slides(self) -> None:
        """Raise ``ValueError`` unless the window size is a multiple of the slide."""
        if self.size_s % self.slide_s:
            raise ValueError(
                f"slide_s={self.slide_s} must divide size_s={self.size_s} here"
            )


DEFAULT_SPEC = RankingSpec()
