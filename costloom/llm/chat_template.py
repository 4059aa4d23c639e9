"""Chat template markers and the vocabulary used to tokenize conversations."""

from __future__ import annotations

import base64
import re
from itertools import pairwise

import tiktoken

# Pre-tokenization regex for the byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer's regex engine overflows on very long character runs, so they are encoded in chunks.
_MAX_RUN_LENGTH = 10_000
_LONG_RUN_PATTERN = re.compile(
    rf"(?<!\s)\s{{{_MAX_RUN_LENGTH},}}|(?<!\S)\S{{{_MAX_RUN_LENGTH},}}"
)


class ChatTemplate:
    """Chat format: ``begin``, then ``open_role`` role ``close_role`` text ``end`` for each turn.

    A marker inside a role or text is escaped by inserting a backslash after its first character.
    Markers that already look escaped get an extra backslash, so escaping is always reversible.
    """

    def __init__(
        self,
        begin: str = "<s>",
        open_role: str = "[INST]",
        close_role: str = "[/INST]",
        end: str = "</s>",
    ) -> None:
        self.markers = (begin, open_role, close_role, end)
        first_chars = {marker[:1] for marker in self.markers}
        suffixes = [marker[1:] for marker in self.markers]
        if (
            not all(suffixes)
            or first_chars & set("".join(suffixes))
            or "\\" in "".join(self.markers)
        ):
            raise ValueError(
                "A marker needs two characters, no backslash, and no marker's first one inside it."
            )
        patterns = (
            rf"{re.escape(m[0])}\\*(?={re.escape(m[1:])})" for m in self.markers
        )
        self._marker_starts = re.compile("|".join(patterns))

    def escape(self, content: str) -> str:
        """Escape every marker in ``content``."""
        return self._marker_starts.sub(r"\g<0>\\", content)

    def unescape(self, content: str) -> str:
        """Reverse :meth:`escape`, restoring the original content."""
        return self._marker_starts.sub(
            lambda match: match[0].removesuffix("\\"), content
        )


class ChatVocabulary:
    """A byte-level BPE vocabulary from a rank file, with one special token per template marker.

    The rank file is read at construction time. Content never encodes to a special token ID.
    """

    def __init__(self, rank_file: str, template: ChatTemplate = ChatTemplate()) -> None:
        with open(rank_file, "rb") as lines:
            entries = (line.split() for line in lines if line.strip())
            ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.template = template
        self.begin = max(ranks.values()) + 1
        self.open_role, self.close_role, self.end = range(
            self.begin + 1, self.begin + 4
        )
        special_tokens = {
            marker: i for i, marker in enumerate(template.markers, self.begin)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def encode(self, content: str) -> list[int]:
        """Escape a role or text and encode it as token IDs."""
        content = self.template.escape(content)
        runs = (
            _LONG_RUN_PATTERN.finditer(content)
            if len(content) > _MAX_RUN_LENGTH
            else ()
        )
        boundaries = [
            0,
            *(pos for run in runs for pos in range(*run.span(), _MAX_RUN_LENGTH)),
            len(content),
        ]
        return [
            i
            for start, end in pairwise(boundaries)
            for i in self._encoding.encode_ordinary(content[start:end])
        ]

    def render(self, ids: list[int]) -> str:
        """Decode token IDs to formatted text, keeping markers and escapes."""
        return self._encoding.decode(ids)

    def decode(self, ids: list[int]) -> str:
        """Reverse :meth:`encode`, restoring the original role or text."""
        return self.template.unescape(self.render(ids))
