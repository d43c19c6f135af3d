from venuelens.cli import main
from venuelens.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
