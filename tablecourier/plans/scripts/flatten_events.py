"""Transform script: read JSON lines {"id", "line"} on stdin, print flattened events.

For each input, ``[`` + line + ``]`` must parse as a JSON array of objects; each object
is printed with object and array member values replaced by their JSON text. A line
that does not parse, or holds a non-object, is reported as an error for that input.
"""

import json
import sys


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def flatten(event):
    return {k: json.dumps(v, ensure_ascii=False) if isinstance(v, (dict, list)) else v
            for k, v in event.items()}


def main():
    out = sys.stdout
    for raw in sys.stdin:
        rec = json.loads(raw)
        i, line = rec["id"], rec["line"]
        try:
            values = json.loads("[" + line + "]", parse_constant=_reject_constant)
            if any(not isinstance(v, dict) for v in values):
                raise ValueError("line holds a value that is not a JSON object")
        except ValueError as e:
            out.write(json.dumps({"id": i, "error": str(e)}) + "\n")
            continue
        for v in values:
            out.write(json.dumps({"id": i, "out": json.dumps(flatten(v), ensure_ascii=False)}) + "\n")


if __name__ == "__main__":
    main()
