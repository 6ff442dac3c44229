from tonegauge.cli import main

raise SystemExit(main())
