from sirengrid.cli import main
from sirengrid.llm.queries import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, program="sirengrid.llm")
