import sys

from tallyfit.cli import main

sys.exit(main())
