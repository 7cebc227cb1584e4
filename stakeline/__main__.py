"""Entry point for ``python -m stakeline``."""

from stakeline.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
