import sys

from logtide.jobs import main

sys.exit(main())
