"""``python -m paddock``: see ``paddock.cli``."""

from paddock.cli import main

main()
