"""Entry point for ``python -m hitmill.llm``."""

from hitmill.llm.cli import main

if __name__ == "__main__":
    main()
