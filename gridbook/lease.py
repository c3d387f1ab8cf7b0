"""Single-writer locking based on lease files that expire if their holder crashes."""

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from gridbook.errors import GridbookError
from gridbook.paths import SharedPath

LEASE_SECONDS = 120


@contextmanager
def lease(folder: SharedPath, holder: str) -> Iterator[None]:
    """Acquire the lease in ``folder``, or raise if another writer holds it.

    Lease files are numbered, and the highest is active as long as its holder's heartbeat keeps touching it. Taking
    over an expired lease therefore means creating the next file, which only one contender can do.
    """
    folder.make_folder()
    latest_lease_no = max(map(int, folder.names()), default=0)
    if (
        latest_lease_no
        and time.time() - (folder / str(latest_lease_no)).modified_at() < LEASE_SECONDS
    ):
        raise GridbookError(
            f"{(folder / str(latest_lease_no)).read_text()} is writing and holds {folder}; "
            f"if it was lost, its lease ends within {LEASE_SECONDS} seconds"
        )
    try:
        folder.add_text_file(str(latest_lease_no + 1), holder)
    except OSError as error:
        raise GridbookError(
            f"another application is writing and holds {folder}"
        ) from error
    lease_file = folder / str(latest_lease_no + 1)
    released = threading.Event()

    def renew() -> None:
        while not released.wait(LEASE_SECONDS / 4):
            lease_file.touch()

    heartbeat_thread = threading.Thread(target=renew, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        lease_file.remove()
