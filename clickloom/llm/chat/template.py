"""A chat template that round-trips losslessly for any turn content.

Control tokens in a role or text are escaped with a backslash after their first character: `</s>` becomes `<\\/s>`.
Tokens that already have backslashes there get one more, so escaping is reversible. All other text is unchanged.
"""

import re
from collections.abc import Iterable

from clickloom.llm.chat.layouts import ASSISTANT

# Control tokens from common chat formats, which a tokenizer might also treat as special tokens.
RESERVED_TOKENS = (
    "<s>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)


class ChatTemplate:
    """Renders each turn as `start`, role, `separator`, text and `end`."""

    def __init__(
        self,
        start: str = "<|turn|>",
        separator: str = "<|text|>",
        end: str = "</s>",
        reserved: Iterable[str] = RESERVED_TOKENS,
    ):
        tokens = sorted({start, separator, end, *reserved})
        special_chars = {token[:1] for token in tokens} | {"\\"}
        # Ensure control tokens cannot overlap or form across the boundary between text and a delimiter.
        if any(
            len(token) < 2 or token[0] == "\\" or special_chars & set(token[1:])
            for token in tokens
        ):
            raise ValueError(
                "control strings need a first character that occurs nowhere else in any of them"
            )
        self.start = start
        self.separator = separator
        self.end = end
        escape_pattern = "|".join(
            rf"{re.escape(token[0])}(?=\\*{re.escape(token[1:])})" for token in tokens
        )
        self._unescaped = re.compile(f"({escape_pattern})")
        self._escaped = re.compile(rf"({escape_pattern})\\")
        self._turn = re.compile(
            f"{re.escape(start)}(.*?){re.escape(separator)}(.*?){re.escape(end)}",
            re.DOTALL,
        )

    def escape(self, text: str) -> str:
        return self._unescaped.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) turns and return the text and its loss mask (code point ranges of assistant text)."""
        parts, loss_spans, offset = [], [], 0
        for role, text in turns:
            header = self.start + self.escape(role) + self.separator
            body = self.escape(text)
            if role == ASSISTANT:
                loss_spans.append(
                    (offset + len(header), offset + len(header) + len(body))
                )
            parts += header, body, self.end
            offset += len(header) + len(body) + len(self.end)
        return "".join(parts), loss_spans

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse text produced by `render` back into (role, text) turns."""
        return [
            (self.unescape(role), self.unescape(text))
            for role, text in self._turn.findall(formatted)
        ]
