"""Parse JSON of unknown schema with `from_json`, preserving scalar types and number formatting.

With a string schema, `from_json` returns the same result for `"5"` and `5`, and normalizes `1.50` to `1.5`. To avoid
this, scalars are tagged before parsing: the string `"5"` becomes `"~5"` and the number `1.50` becomes `"1.50~"`.
A *tagged value* is a tagged scalar, `true`, `false`, null, or a serialized array or object of tagged
values. `parse` produces tagged values, and the other functions extract their contents.
"""

from driftwell.functions.syntax import let, literal

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"""

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_UP_TO_SCALAR = rf'\G((?:[^"\d-]++|"{_STRING_BODY}"\s*+:)*+)'
_SCALAR = rf'{_UP_TO_SCALAR}(?:"({_STRING_BODY})"|({_NUMBER})(?!\s*+:))'
_TAGGED_SCALAR = rf'{_UP_TO_SCALAR}(?:(")~({_STRING_BODY}")|"([^~]++)~")'
_BACKSLASH, _BACKSLASH_ESCAPE = "\\", r"\u005C"
_QUOTE_OR_OTHER_ESCAPE = r'"|\\(?!u005C|uD[89A-F])'


def parse(text: str, schema: str = "string") -> str:
    """Parse a JSON string using `schema`, a type whose leaves are tagged values.

    Returns null unless the input is exactly one valid JSON document matching the schema. `from_json` ignores
    trailing content, so the document is wrapped in an object where a sentinel key must immediately follow it. The
    sentinel is the MD5 hash of the input, so the input cannot contain it.
    """
    tagged_json = f"""regexp_replace({text}, {literal(_SCALAR)}, '$1"$3~$2"')"""
    wrapped_json = f"""concat('{{"parts":{{"document":', {tagged_json}, ',"', end_mark, '":null}}}}')"""
    wrapper_schema = literal(f"parts map<string, {schema}>, fault string")
    document = let(
        "wrapper",
        f"from_json({wrapped_json}, {wrapper_schema}, {_STRICT_JSON_OPTIONS})",
        """IF(wrapper.fault IS NULL AND map_keys(wrapper.parts) = array('document', end_mark),
            wrapper.parts['document'], NULL)""",
    )
    return let("end_mark", f"md5({text})", document)


def elements(value: str) -> str:
    """Parse a JSON array into an array of tagged values. Returns null for other types."""
    return f"IF(startswith({value}, '['), from_json({value}, 'array<string>'), NULL)"


def parse_object(value: str) -> str:
    """Parse a JSON object into a map of tagged values, preserving key order. Returns null for other types."""
    return deduplicate_keys(
        f"IF(startswith({value}, '{{'), from_json({value}, 'map<string, string>'), NULL)"
    )


def deduplicate_keys(parsed_map: str) -> str:
    """Remove duplicate keys left by `from_json`, keeping each key's first position and last value."""
    sorted_keys = (
        "sort_array(transform(map_keys(written), (key, place) -> struct(key, place)))"
    )
    key_positions = """sort_array(zip_with(
        filter(by_key, (entry, i) -> entry.key IS DISTINCT FROM get(by_key, i - 1).key),
        filter(by_key, (entry, i) -> entry.key IS DISTINCT FROM get(by_key, i + 1).key),
        (earliest, latest) -> struct(earliest.place AS earliest, latest.place AS latest, latest.key AS key)))"""
    deduplicated_map = f"map_from_entries(transform({key_positions}, kept -> (kept.key, map_values(written)[kept.latest])))"
    has_duplicates = "size(array_distinct(map_keys(written))) < size(written)"
    return let(
        "written",
        parsed_map,
        f"IF({has_duplicates}, {let('by_key', sorted_keys, deduplicated_map)}, written)",
    )


def kind(value: str) -> str:
    """Classify a tagged value as string, number, boolean, nested or missing."""
    return f"""CASE WHEN {value} IS NULL THEN 'missing'
        WHEN startswith({value}, '~') THEN 'string'
        WHEN endswith({value}, '~') THEN 'number'
        WHEN {value} IN ('true', 'false') THEN 'boolean'
        ELSE 'nested' END"""


def string_text(value: str) -> str:
    """Return the decoded text of a JSON string, or null for other types."""
    return f"IF(startswith({value}, '~'), substr({value}, 2), NULL)"


def number_text(value: str) -> str:
    """Return the original text of a JSON number, or null for other types."""
    return f"IF(endswith({value}, '~') AND NOT startswith({value}, '~'), substring_index({value}, '~', 1), NULL)"


def text(value: str) -> str:
    """Convert a tagged value to text: strings decoded, numbers and booleans verbatim, nested values as compact JSON."""
    return f"""CASE WHEN startswith({value}, '~') THEN substr({value}, 2)
        WHEN endswith({value}, '~') THEN substring_index({value}, '~', 1)
        WHEN {value} IS NULL OR {value} IN ('true', 'false') THEN {value}
        ELSE {_unescape_surrogate_pairs(f"regexp_replace({value}, {literal(_TAGGED_SCALAR)}, '$1$2$3$4')")} END"""


def _unescape_surrogate_pairs(json: str) -> str:
    """Restore non-BMP characters, such as emoji, which `from_json` escapes within nested values.

    All other escapes and quotes are escaped again, and the result is parsed as a single JSON string.
    """
    backslash_encoded = (
        f"replace({json}, {literal(_BACKSLASH * 2)}, {literal(_BACKSLASH_ESCAPE * 2)})"
    )
    escaped = f"regexp_replace({backslash_encoded}, {literal(_QUOTE_OR_OTHER_ESCAPE)}, {literal(r'\\$0')})"
    return f"""from_json('["' || {escaped} || '"]', 'array<string>')[0]"""
