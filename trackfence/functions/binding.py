"""Let-bindings for intermediate values in a SQL expression."""


def let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``body`` with ``name`` bound to ``value``, so Spark computes the value only once.

    Repeating a long expression instead can make Spark's generated code too large for the JVM to compile.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
