"""Structured Streaming jobs that update results incrementally as export files arrive.

Bulletins can arrive years late and corrections must still apply, so none of these jobs uses a
watermark. Each converges to the result of its batch equivalent, whatever the micro-batch boundaries.
"""
