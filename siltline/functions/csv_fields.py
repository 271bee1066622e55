"""SQL expressions for splitting CSV records into fields.

Spark's CSV reader binds columns by position, supports only one null token and does not expose a record's
field count. These limits prevent loading by name, so records are read as text and split here. Repeated
regex groups are possessive: matching takes linear time and constant stack space, regardless of field length.
"""

from __future__ import annotations

from dataclasses import dataclass

from siltline.functions.sql_text import literal, literal_list


@dataclass(frozen=True)
class CsvDialect:
    """Format options for a dataset's CSV files.

    Spaces around a field are trimmed. ``escape`` applies only inside quotes, and only before a quote
    or itself; set it to the quote for files that double their quotes. Null tokens are null whether
    quoted or not. A load rejects a record with text between a closing quote and the next delimiter. An
    unclosed quote extends to the end of its line or, with ``multiline``, into the following lines.
    """

    delimiter: str = ","
    quote: str = '"'
    escape: str = "\\"
    null_tokens: tuple[str, ...] = ("", "NULL", "null")
    multiline: bool = False

    def __post_init__(self) -> None:
        if any(
            len(char) != 1 or char in " \r\n"
            for char in (self.delimiter, self.quote, self.escape)
        ):
            raise ValueError(
                "delimiter, quote and escape must each be one character, not a space or line end"
            )
        if self.delimiter in (self.quote, self.escape):
            raise ValueError("the delimiter must differ from the quote and the escape")


def _regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


def _quoted_content_pattern(dialect: CsvDialect) -> str:
    quote = _regex_char(dialect.quote)
    escape = _regex_char(dialect.escape)
    if quote == escape:
        return f"(?>[^{quote}]*)(?:{quote}{quote}[^{quote}]*)*+"
    return f"(?>[^{quote}{escape}]*)(?:{escape}.?[^{quote}{escape}]*)*+"


def strip_carriage_return(line: str) -> str:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), substr({line}, 1, length({line}) - 1), {line})"


def has_content(line: str) -> str:
    """True unless the line is empty or all spaces."""
    return f"ltrim({line}) != ''"


def split_tokens(record: str, dialect: CsvDialect) -> str:
    """Split a record into an array of tokens, one per field, for :func:`token_value` to decode.

    The token of a quoted field keeps its opening quote and its escapes.
    """
    sep = _regex_char(dialect.delimiter)
    quote = _regex_char(dialect.quote)
    field_pattern = (
        f"(?s){sep} *({quote}{_quoted_content_pattern(dialect)}|[^{sep}]*)[^{sep}]*"
    )
    return f"regexp_extract_all(concat({literal(dialect.delimiter)}, {record}), {literal(field_pattern)}, 1)"


def is_null_token(token: str, dialect: CsvDialect) -> str:
    """True if a token is missing or matches one of the dialect's null tokens."""
    if not dialect.null_tokens:
        return f"({token} IS NULL)"
    quoted = literal_list(
        dialect.quote + null_token for null_token in dialect.null_tokens
    )
    return f"({token} IS NULL OR rtrim({token}) IN ({literal_list(dialect.null_tokens)}) OR {token} IN ({quoted}))"


def token_text(token: str, dialect: CsvDialect) -> str:
    """Decode a token by removing its padding, quotes and escapes."""
    quote, escape = dialect.quote, dialect.escape
    escaped = f"{_regex_char(escape)}([{_regex_char(quote)}{_regex_char(escape)}])"
    return f"""CASE
        WHEN NOT startswith({token}, {literal(quote)}) THEN rtrim({token})
        WHEN contains({token}, {literal(escape * 2)}) THEN regexp_replace(substr({token}, 2), {literal(escaped)}, '$1')
        ELSE replace(substr({token}, 2), {literal(escape + quote)}, {literal(quote)})
    END"""


def token_value(token: str, dialect: CsvDialect) -> str:
    """Decode a token, returning null for a null token."""
    return f"if({is_null_token(token, dialect)}, NULL, {token_text(token, dialect)})"


def has_text_after_quote(record: str, dialect: CsvDialect) -> str:
    """True if a field has non-space text after its closing quote, e.g. due to a mismatched escape character."""
    sep = _regex_char(dialect.delimiter)
    quote = _regex_char(dialect.quote)
    content = _quoted_content_pattern(dialect)
    valid_field = f" *+(?:{quote}{content}{quote} *+|(?!{quote})[^{sep}]*+){sep}"
    pattern = rf"(?s)\A(?:{valid_field})*+ *+{quote}{content}{quote} *+[^{sep}]"
    return f"(contains({record}, {literal(dialect.quote)}) AND {record} RLIKE {literal(pattern)})"


def ends_inside_quotes(line: str, dialect: CsvDialect, *, starts_inside: bool) -> str:
    """True if a quoted field is still open at the end of the line."""
    sep = _regex_char(dialect.delimiter)
    quote = _regex_char(dialect.quote)
    content = _quoted_content_pattern(dialect)
    closed_field = f" *+(?:{quote}{content}{quote}|(?!{quote}))[^{sep}]*+{sep}"
    pattern = rf"(?s)\A(?:{closed_field})*+ *+{quote}{content}\z"
    text = f"concat({literal(dialect.quote)}, {line})" if starts_inside else line
    return f"({text} RLIKE {literal(pattern)})"
