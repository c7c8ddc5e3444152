from gaugewatch.cli import main

main()
