"""Minimal HTTP client for use inside Spark tasks."""

import time
import urllib.error
import urllib.parse
import urllib.request
from http.client import HTTPException

USER_AGENT = "shopdex/0.1 (business directory crawler)"

# Status, final URL after redirects, and body. All three are None if the server did not respond.
FetchResult = tuple[int | None, str | None, str | None]
NO_RESPONSE: FetchResult = (None, None, None)

MAX_BODY_BYTES = 5 << 20


def build_http_opener(
    *transports: urllib.request.BaseHandler,
) -> urllib.request.OpenerDirector:
    """Build an opener that follows redirects and is HTTP(S)-only, so it cannot open local files."""
    opener = urllib.request.OpenerDirector()
    opener.addheaders = [("User-Agent", USER_AGENT)]
    handlers = (
        *(transports or (urllib.request.HTTPHandler(), urllib.request.HTTPSHandler())),
        urllib.request.UnknownHandler(),
        urllib.request.HTTPRedirectHandler(),
        urllib.request.HTTPDefaultErrorHandler(),
        urllib.request.HTTPErrorProcessor(),
    )
    for handler in handlers:
        opener.add_handler(handler)
    return opener


def http_get(
    url: str, timeout: float, opener: urllib.request.OpenerDirector | None = None
) -> FetchResult:
    """Fetch a page within about ``timeout`` seconds. HTTP error statuses are returned, not raised.

    A body larger than ``MAX_BODY_BYTES`` is treated as a file download. The result keeps its status
    and URL but has a None body, which distinguishes it from an empty page.
    """
    deadline = time.monotonic() + timeout
    try:
        try:
            response = (opener or build_http_opener()).open(
                _quote_url_path(url), timeout=timeout
            )
        except urllib.error.HTTPError as error:
            response = error
        with response:
            body = bytearray()
            while chunk := response.read1(1 << 16):
                if time.monotonic() > deadline:
                    return NO_RESPONSE
                body += chunk
                if len(body) > MAX_BODY_BYTES:
                    return response.status, response.url, None
            charset = response.headers.get_content_charset()
            return response.status, response.url, _decode_body(body, charset)
    except (OSError, HTTPException, ValueError):
        return NO_RESPONSE


def _quote_url_path(url: str) -> str:
    parts = urllib.parse.urlsplit(url)
    return parts._replace(
        path=urllib.parse.quote(parts.path, safe="/%:@!$&'()*+,;=")
    ).geturl()


def _decode_body(body: bytearray, charset: str | None) -> str:
    try:
        return body.decode(charset or "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")
