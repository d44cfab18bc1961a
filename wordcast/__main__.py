import sys

from wordcast.cli import main

sys.exit(main())
