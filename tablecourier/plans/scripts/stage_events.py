"""Example user functions for event messages, loaded by name.

``stage`` returns the event object with ``stage`` set to ``ingested`` unless the text
is not exactly one JSON object or its ``type`` is ``probe`` (then null).
``stage_or_raise`` is the throwing variant: invalid JSON, several values or a
non-object raise; a probe returns null.
"""

import json


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def _parse(text):
    return json.loads(text, parse_constant=_reject_constant)


def stage(text):
    try:
        value = _parse(text)
    except ValueError:
        return None
    if not isinstance(value, dict) or value.get("type") == "probe":
        return None
    value["stage"] = "ingested"
    return json.dumps(value, ensure_ascii=False)


def stage_or_raise(text):
    value = _parse(text)
    if not isinstance(value, dict):
        raise TypeError(f"payload is a JSON {type(value).__name__}, not an object")
    if value.get("type") == "probe":
        return None
    value["stage"] = "ingested"
    return json.dumps(value, ensure_ascii=False)
