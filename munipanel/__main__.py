"""Entry point for `python -m munipanel`."""

from munipanel.cli import main

if __name__ == "__main__":
    main()
