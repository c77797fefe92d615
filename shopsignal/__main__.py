import sys

from shopsignal.cli import main

sys.exit(main())
