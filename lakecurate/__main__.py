from lakecurate.cli import main

main()
