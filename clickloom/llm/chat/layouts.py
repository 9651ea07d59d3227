"""Declarative mappings from chat and instruction record layouts to conversation turns.

Path syntax: `a.b` selects an object field, `a[]` selects every list element, and `a.0` selects the first element.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
_ROLE_ALIASES = {
    "human": USER,
    "prompter": USER,
    "gpt": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}


def field_paths(record: object) -> frozenset[str]:
    """Return the paths of all fields at any depth, ignoring values, ordering and list lengths."""
    paths, stack = set(), [("", record)]
    while stack:
        path, node = stack.pop()
        if isinstance(node, dict):
            children = [
                (f"{path}.{name}" if path else name, value)
                for name, value in node.items()
            ]
        else:
            children = (
                [(f"{path}[]", value) for value in node]
                if isinstance(node, list)
                else []
            )
        paths.update(child_path for child_path, _ in children)
        stack += children
    return frozenset(paths)


def _values(node: object, path: str) -> list:
    """Return the values at `path`, including nulls, or an empty list if the path is missing."""
    nodes = [node]
    for segment in path.split("."):
        name = segment.removesuffix("[]")
        if name.isdecimal():
            nodes = [
                node[int(name)]
                for node in nodes
                if isinstance(node, list) and int(name) < len(node)
            ]
        else:
            nodes = [
                node[name] for node in nodes if isinstance(node, dict) and name in node
            ]
        if segment.endswith("[]"):
            nodes = [
                element for node in nodes if isinstance(node, list) for element in node
            ]
    return nodes


def _extract_text(node: object, paths: tuple[str, ...]) -> str | None:
    """Join the text values at `paths` with blank lines. Return None if none of the paths exist."""
    values = [value for path in paths for value in _values(node, path)]
    texts = (
        json.dumps(value) if isinstance(value, bool) else value for value in values
    )
    return (
        "\n\n".join(text for text in texts if text and isinstance(text, str))
        if values
        else None
    )


@dataclass(frozen=True)
class TurnMapping:
    """Maps the text at `paths` to a fixed-role turn if any path exists. Empty `optional` turns are skipped."""

    role: str
    paths: tuple[str, ...]
    optional: bool = False

    def turns(self, node: object) -> Iterator[dict]:
        text = _extract_text(node, self.paths)
        if text or (text is not None and not self.optional):
            yield {"role": self.role, "text": text}


@dataclass(frozen=True)
class Message:
    """Maps a message to a turn, resolving its role through the `role_names` aliases. Requires a role or text field."""

    role_path: str
    paths: tuple[str, ...]
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, node: object) -> Iterator[dict]:
        role = _extract_text(node, (self.role_path,))
        text = _extract_text(node, self.paths)
        if role is not None or text is not None:
            yield {"role": self.role_names.get(role, role or ""), "text": text or ""}


@dataclass(frozen=True)
class ForEach:
    """Applies `steps` to every element at `path` to produce turns."""

    path: str
    steps: tuple[TurnMapping | Message, ...]

    def turns(self, node: object) -> Iterator[dict]:
        for element in _values(node, self.path):
            for step in self.steps:
                yield from step.turns(element)


@dataclass(frozen=True)
class Layout:
    """Maps records that contain every path in `requires` to turns."""

    name: str
    requires: tuple[str, ...]
    steps: tuple[TurnMapping | Message | ForEach, ...]

    def fits(self, paths: frozenset[str]) -> bool:
        """Return whether every required path holds a scalar. Objects and lists would be read as empty text."""
        nested_prefixes = tuple(
            required + suffix for required in self.requires for suffix in (".", "[]")
        )
        return paths.issuperset(self.requires) and not any(
            path.startswith(nested_prefixes) for path in paths
        )

    def turns(self, record: object) -> list[dict]:
        return [turn for step in self.steps for turn in step.turns(record)]


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    return Layout(
        name,
        (prompt_paths[0], response_path),
        (
            _SYSTEM_PROMPT,
            _HISTORY,
            TurnMapping(USER, prompt_paths),
            TurnMapping(ASSISTANT, (response_path,)),
        ),
    )


def _dialogue_layout(name: str, path: str, role_path: str, *text_paths: str) -> Layout:
    return Layout(
        name,
        (f"{path}.{role_path}",),
        (
            _SYSTEM_PROMPT,
            ForEach(path, (Message(role_path, text_paths, _ROLE_ALIASES),)),
        ),
    )


def _message_lists_layout(name: str, *paths: str) -> Layout:
    steps = (ForEach(path, (_MESSAGE,)) for path in paths)
    return Layout(
        name, tuple(f"{path}.role" for path in paths), (_SYSTEM_PROMPT, *steps)
    )


_MESSAGE = Message("role", ("content", "content[].text", "text"), _ROLE_ALIASES)
_SYSTEM_PROMPT = TurnMapping(
    SYSTEM,
    ("system", "system_prompt", "system_instruction.parts[].text"),
    optional=True,
)
# History entries can be user/assistant objects, two-element lists or individual messages.
_HISTORY = ForEach(
    "history[]",
    (
        TurnMapping(USER, ("user", "0")),
        TurnMapping(ASSISTANT, ("assistant", "1")),
        _MESSAGE,
    ),
)

# Order matters: the first matching layout is used.
LAYOUTS = (
    _message_lists_layout("messages", "messages[]"),
    _dialogue_layout(
        "authored_messages", "messages[]", "author.role", "content.parts[]"
    ),
    _dialogue_layout("conversations", "conversations[]", "from", "value"),
    _dialogue_layout("contents", "contents[]", "role", "parts[].text"),
    _dialogue_layout("utterances", "dialogue[]", "speaker", "text", "utterance"),
    _message_lists_layout("prompt_completion_messages", "prompt[]", "completion[]"),
    _message_lists_layout("preference_messages", "prompt[]", "chosen[]"),
    # Without a list of prompt messages, `chosen` holds the full dialogue and a string prompt is redundant.
    _message_lists_layout("preference_dialogue", "chosen[]"),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("preference_pair", ("prompt",), "chosen"),
    _prompt_response_layout("question_answer", ("question", "context"), "answer"),
    _prompt_response_layout("question_response", ("question",), "response"),
    _prompt_response_layout("inputs_targets", ("inputs",), "targets"),
    Layout(
        "single_turn",
        ("role",),
        (Message("role", ("text", "content", "content[].text")),),
    ),
)
