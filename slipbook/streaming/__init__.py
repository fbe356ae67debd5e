"""Tables updated incrementally by Structured Streaming as files arrive.

Late-arriving changes are never dropped, so none of these streams uses a watermark.
"""
