"""Physical plan text through the public ``explain`` output."""

import contextlib
import io


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()
