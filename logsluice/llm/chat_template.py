"""A sandboxed template language for conversations, compiled to closures.

    {{ expression }}                          output a value
    {% for name in expression %} {% endfor %} provides loop.index0, loop.first and loop.last
    {% if %} {% elif %} {% else %} {% endif %}
    {% set name = expression %}               in scope until the end of the enclosing block
    {% generation %} {% endgeneration %}      mark text to include in the training loss
    {# comment #}                             a "-" inside a delimiter trims whitespace outside it

Expressions support literals, lists, ``+ - %``, comparisons, ``and or not``, ``a if test else b``,
indexing, field access and calls to allowlisted functions. They are never passed to ``eval``, and
field access is always a dictionary lookup, so templates cannot access objects, files or modules.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple

MESSAGES = "messages"
FUNCTIONS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
}

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda a, b: operator.index(a) % b,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b,
}


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


class Node(NamedTuple):
    """A syntax tree node. ``value`` is a constant, a name or a function, depending on ``kind``."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


@dataclass
class RenderResult:
    """Output buffer for consecutive messages starting at ``first_turn``, out of ``n_turns``."""

    messages: list[dict]
    first_turn: int
    n_turns: int
    muted: bool = False
    length: int = 0
    pieces: list[str] = field(default_factory=list)
    marks: list[tuple[int, int]] = field(default_factory=list)

    def write(self, value: Any) -> None:
        if not self.muted and value is not None:
            self.pieces.append(str(value))
            self.length += len(self.pieces[-1])


class ChatTemplate:
    """A template with exactly one top-level loop over ``messages``.

    This allows a long conversation to be rendered in parts: only the first part emits the content
    before the loop, and only the last part emits the content after it.
    """

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        functions: Mapping[str, Callable] | None = None,
    ) -> None:
        tree, _ = _parse_block(
            _tokenize(source), {**FUNCTIONS, **(functions or {})}, ends=("",)
        )
        scope = {
            name: Node("constant", value) for name, value in (constants or {}).items()
        }
        self.tree = _fold_constants(tree, scope)
        if _count_loops(self.tree, top_level=True) != 1:
            raise TemplateError(f"Expected exactly one loop over {MESSAGES}")
        self._run = _compile_node(self.tree)

    def render(
        self, messages: list[dict], first_turn: int = 0, n_turns: int | None = None
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the code point spans of its generation blocks."""
        n_turns = len(messages) if n_turns is None else n_turns
        out = RenderResult(messages, first_turn, n_turns, muted=first_turn > 0)
        self._run({}, out)
        return "".join(out.pieces), out.marks


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(keyword, argument)`` tokens. An empty keyword marks the end of the template."""
    segments = ["", *_TAG.split(source), ""]
    for prev_tag, text, tag in zip(segments[::2], segments[1::2], segments[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "{text}", text.rstrip() if tag[2:3] == "-" else text
        tag_body = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "{value}", tag_body
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\S*)\s*(.*)", tag_body or "{}", re.DOTALL).groups()
    yield "", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]],
    functions: Mapping[str, Callable],
    ends: tuple[str, ...],
) -> tuple[Node, tuple[str, str]]:
    """Parse statements up to a keyword in ``ends``, and return the block and its closing tag."""

    def parse_until(*ends: str) -> tuple[Node, tuple[str, str]]:
        return _parse_block(tokens, functions, ends)

    def parse_expr(source: str) -> Node:
        try:
            return _parse_expression(
                ast.parse(f"({source})", mode="eval").body, functions
            )
        except SyntaxError as error:
            raise TemplateError(f"Cannot read the expression {source!r}") from error

    def parse_if(test: str) -> Node:
        body, (keyword, argument) = parse_until("elif", "else", "endif")
        if keyword == "elif":
            else_branch = parse_if(argument)
        else:
            else_branch = (
                parse_until("endif")[0] if keyword == "else" else Node("block")
            )
        return Node("if", None, (parse_expr(test), body, else_branch))

    nodes = []
    while (tag := next(tokens))[0] not in ends:
        match tag:
            case "{text}", text:
                nodes.append(Node("write", None, (Node("constant", text),)))
            case "{value}", source:
                nodes.append(Node("write", None, (parse_expr(source),)))
            case "if", test:
                nodes.append(parse_if(test))
            case "generation", "":
                nodes.append(
                    Node("generation", None, (parse_until("endgeneration")[0],))
                )
            case "for", clause if parts := re.fullmatch(
                r"(\w+)\s+in\s+(.+)", clause, re.DOTALL
            ):
                body = parse_until("endfor")[0]
                if parts[2] == MESSAGES:
                    nodes.append(Node("turns", parts[1], (body,)))
                else:
                    nodes.append(Node("for", parts[1], (parse_expr(parts[2]), body)))
            case "set", clause if parts := re.fullmatch(
                r"(\w+)\s*=(.+)", clause, re.DOTALL
            ):
                rest, tag = parse_until(*ends)
                nodes.append(Node("set", parts[1], (parse_expr(parts[2]), rest)))
                break
            case keyword, argument:
                raise TemplateError(
                    f"Unexpected {f'{keyword} {argument}'.strip() or 'end'!r}"
                )
    return Node("block", None, tuple(nodes)), tag


def _parse_expression(tree: ast.expr, functions: Mapping[str, Callable]) -> Node:
    def build_node(kind: str, value: Any, *children: ast.expr) -> Node:
        return Node(
            kind,
            value,
            tuple(_parse_expression(child, functions) for child in children),
        )

    match tree:
        case ast.Constant(str() | int() | None as value):
            return Node("constant", value)
        case ast.Name(name):
            return Node("name", name)
        case ast.List(items):
            return build_node("apply", lambda *values: values, *items)
        case ast.Attribute(container, name):
            return build_node("apply", operator.getitem, container, ast.Constant(name))
        case ast.Subscript(container, index):
            return build_node("apply", operator.getitem, container, index)
        case ast.Call(ast.Name(name), arguments, []) if name in functions:
            return build_node("apply", functions[name], *arguments)
        case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
            return build_node("apply", _OPERATORS[type(op)], operand)
        case ast.BinOp(a, op, b) | ast.Compare(a, [op], [b]) if type(op) in _OPERATORS:
            return build_node("apply", _OPERATORS[type(op)], a, b)
        case ast.IfExp(test, then_branch, else_branch):
            return build_node("if", None, test, then_branch, else_branch)
        case ast.BoolOp(op, [first, *others]):
            rest = ast.BoolOp(op, others) if len(others) > 1 else others[0]
            branches = (rest, first) if isinstance(op, ast.And) else (first, rest)
            return build_node("if", None, first, *branches)
    raise TemplateError(f"A template may not use {ast.unparse(tree)!r}")


def _fold_constants(node: Node, scope: dict[str, Node]) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literals."""
    kind, value, children = node
    if kind == "name":
        if value not in scope:
            raise TemplateError(f"Unknown name {value!r}")
        return scope[value]
    if kind in ("for", "turns", "set"):
        *exprs, body = children
        exprs = [_fold_constants(expr, scope) for expr in exprs]
        if kind == "set" and exprs[0].kind == "constant":
            return _fold_constants(body, scope | {value: exprs[0]})
        names = [value] if kind == "set" else [value, "loop"]
        inner_scope = scope | {name: Node("name", name) for name in names}
        return Node(kind, value, (*exprs, _fold_constants(body, inner_scope)))
    if (
        kind == "if"
        and (test := _fold_constants(children[0], scope)).kind == "constant"
    ):
        return _fold_constants(children[1] if test.value else children[2], scope)

    children = tuple(_fold_constants(child, scope) for child in children)
    all_constant = all(child.kind == "constant" for child in children)
    if kind == "apply" and all_constant:
        try:
            return Node("constant", value(*(child.value for child in children)))
        except (TypeError, LookupError, ArithmeticError) as error:
            raise TemplateError(f"A constant expression fails: {error}") from error
    if kind == "write" and all_constant:
        return Node("text", "" if children[0].value is None else str(children[0].value))
    return Node(
        kind, value, _merge_adjacent_literals(children) if kind == "block" else children
    )


def _merge_adjacent_literals(statements: tuple[Node, ...]) -> tuple[Node, ...]:
    merged = []
    for statement in statements:
        for node in statement.children if statement.kind == "block" else [statement]:
            if node.kind == "text" and merged and merged[-1].kind == "text":
                merged[-1] = Node("text", merged[-1].value + node.value)
            elif node != Node("text", ""):
                merged.append(node)
    return tuple(merged)


def _count_loops(node: Node, top_level: bool) -> int:
    if node.kind == "turns" and not top_level:
        raise TemplateError(f"The loop over {MESSAGES} must be at the top level")
    child_is_top_level = top_level and node.kind in ("block", "set")
    return (node.kind == "turns") + sum(
        _count_loops(c, child_is_top_level) for c in node.children
    )


def _compile_node(node: Node) -> Callable[[dict, RenderResult], Any]:
    """Compile a node into a closure that evaluates it in a given scope."""
    kind, value, children = node
    child_fns = [_compile_node(child) for child in children]

    def run_loop(
        items: list, start: int, n_items: int, scope: dict, out: RenderResult
    ) -> None:
        for i, item in enumerate(items, start):
            loop = {"index0": i, "first": i == 0, "last": i == n_items - 1}
            child_fns[-1](scope | {value: item, "loop": loop}, out)

    def run_for(scope: dict, out: RenderResult) -> None:
        items = child_fns[0](scope, out)
        run_loop(items, 0, len(items), scope, out)

    def run_turns(scope: dict, out: RenderResult) -> None:
        out.muted = False
        run_loop(out.messages, out.first_turn, out.n_turns, scope, out)
        out.muted = out.first_turn + len(out.messages) < out.n_turns

    def run_generation(scope: dict, out: RenderResult) -> None:
        start, n_spans = out.length, len(out.marks)
        child_fns[0](scope, out)
        out.marks[n_spans:] = [(start, out.length)] if out.length > start else []

    handlers = {
        "constant": lambda scope, out: value,
        "name": lambda scope, out: scope[value],
        "apply": lambda scope, out: value(*[fn(scope, out) for fn in child_fns]),
        "if": lambda scope, out: child_fns[1 if child_fns[0](scope, out) else 2](
            scope, out
        ),
        "text": lambda scope, out: out.write(value),
        "write": lambda scope, out: out.write(child_fns[0](scope, out)),
        "block": lambda scope, out: [fn(scope, out) for fn in child_fns],
        "set": lambda scope, out: child_fns[1](
            scope | {value: child_fns[0](scope, out)}, out
        ),
        "for": run_for,
        "turns": run_turns,
        "generation": run_generation,
    }
    return handlers[kind]
